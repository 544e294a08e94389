"""Token counts against the library, periodic runs against brute force, and the Merkle manifest against plain hashing."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from marketbars.llm import merkle_manifest, token_counts
from marketbars.llm.merkle_manifest import build_manifest, folded_root, row_digest, siblings_digest
from marketbars.llm.periodic_runs import collapse_runs, find_runs, run_digest
from tests.llm.corpus import documents, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


# -- token counts -----------------------------------------------------------------

ODD_TEXTS = [
    "", None, " ", "   ", "\n", "\n\n a \n", "▁a ▁ b", " x", "a  b   ", "<s> hi</s> <unk>", "é é　x\t\ty",
    "\x00\x01 a", "日本語のテキスト 漢字", "a" * 5000, "\r\n x\r\n", "😀 😀😀", " ".join(words(3, 4000)), "the cat", "the cat",
]


def test_token_counts_equal_the_library(spark):
    model = token_counts.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    docs = documents(spark, ODD_TEXTS).withColumn("hash", F.lit("x")).withColumn("id", F.lit(0))
    for common in (200_000, 3):  # also with pre-tokens that are looked up by a join
        token_counts.COMMON = common
        found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, model).collect()}
        assert found == {i: (len((t or "").encode()), len(library.encode(t or ""))) for i, t in enumerate(ODD_TEXTS)}
    token_counts.COMMON = 200_000
    assert token_counts.count_tokens(docs.limit(0), model).count() == 0
    one_id = token_counts.count_tokens(docs.withColumn("doc_id", F.lit(None).cast("bigint")), model).collect()
    assert [r.n_tokens for r in one_id] == [sum(len(library.encode(t or "")) for t in ODD_TEXTS)]


# -- periodic runs -----------------------------------------------------------------

def runs_of(text: list) -> list[tuple[int, int, int]]:
    """Every maximal stretch of each period, without those that a shorter period explains."""
    found = []
    for period in range(1, len(text) // 4 + 1):
        at = 0
        while at + period < len(text):
            end = at
            while end + period < len(text) and text[end] == text[end + period]:
                end += 1
            length = end - at + period
            stretch = text[at : at + length]
            shorter = any(stretch[d:] == stretch[:-d] for d in range(1, period))
            if end > at and length >= max(6, 4 * period) and not shorter:
                found.append((at, length, period))
            at = end + 1
    return sorted(found)


def test_runs_equal_brute_force():
    draw = random.Random(5)
    for _ in range(400):
        texts = []
        for _ in range(draw.randint(1, 4)):
            text: list[int] = []
            while len(text) < draw.randint(0, 90):
                unit = [draw.randrange(draw.choice([1, 2, 3, 9])) for _ in range(draw.randint(1, 12))]
                text += (unit * draw.randint(1, 7))[: draw.randint(1, 60)]
            texts.append(text)
        hashes = np.array([x * 7919 + 13 for text in texts for x in text], np.uint64)
        found = find_runs(hashes, np.cumsum([0, *map(len, texts)]))
        assert found == [(i, *run) for i, text in enumerate(texts) for run in runs_of(text)]


def test_runs_are_collapsed_and_digested(spark):
    # Made-up texts with repetitions.
    texts = [
        "x " + "ha " * 40 + "end", "a b c\n" * 5 + "a b", "a b a b a b", None, "", "no repeats here", "é\tü " * 9,
        " ".join(words(1, 300)) + " tick tock" * 30_000, "a a a a a", "a a a a a a b b b b b b",
    ]
    docs = documents(spark, texts).withColumn("runs", F.lit(1)).withColumn("collapsed", F.lit(1))
    short = [t if t is None or len(t) < 9000 else "" for t in texts]
    got = {r.doc_id: r for r in collapse_runs(docs).collect()}
    digest = {r.doc_id: r for r in run_digest(docs).collect()}
    for i, text in enumerate(short):
        if text == "" != texts[i]:
            continue
        found = WORD.findall(text or "")
        runs = runs_of(found)
        assert [(r.start, r.length, r.period) for r in got[i].runs] == runs
        repeated = {at for start, length, period in runs for at in range(start + period, start + length)}
        collapsed = " ".join(w for at, w in enumerate(found) if at not in repeated)
        assert got[i].collapsed == collapsed
        listed = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        assert digest[i].runs_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert digest[i].collapsed_sha256 == hashlib.sha256(collapsed.encode()).hexdigest()
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        assert (digest[i].start, digest[i].length, digest[i].period) == best
        assert digest[i].n_runs == len(runs)
    assert [(r.start, r.length, r.period) for r in got[7].runs] == [(300, 60_000, 2)]
    assert collapse_runs(docs.limit(0)).count() == 0


# -- Merkle manifest -----------------------------------------------------------------

def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def root_of(level: list[str]) -> str:
    while len(level) > 1:
        level = [sha("".join(level[i : i + 2])) for i in range(0, len(level), 2)]
    return level[0]


def row_text(row, columns) -> str:
    return "".join("-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in columns)


COLUMNS = ("doc_id", "lang", "text")


@pytest.mark.parametrize("levels", [1, 2, 12])
def test_manifest_proves_every_row(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle_manifest, "BLOCK_LEVELS", levels)
    texts = [None, "", *(f"é text {i % 20}" for i in range(43))]
    docs = documents(spark, texts).withColumn(
        "lang", F.expr("CASE WHEN doc_id % 5 = 0 THEN NULL WHEN doc_id = 7 THEN 'z' WHEN doc_id % 2 = 0 THEN '' ELSE 'en' END")
    ).withColumn("tree", F.lit("clash"))
    # A repeated row and rows without an id.
    docs = docs.union(docs.where("doc_id = 8")).union(docs.where("doc_id in (1, 3)").withColumn("doc_id", F.lit(None).cast("bigint")))
    rows = docs.collect()
    groups = [None, "", "en", "z"]
    ordered = [sorted((r for r in rows if r.lang == g), key=lambda r: (r.doc_id is not None, r.doc_id or 0, sha(row_text(r, COLUMNS)))) for g in groups]
    subroots = [root_of([sha(row_text(r, COLUMNS)) for r in group]) for group in ordered]
    root = root_of(subroots)
    manifest = build_manifest(docs, COLUMNS, carry=("lang",))
    got = manifest.withColumn("folded", folded_root(F.col("leaf"), F.col("proof"))).withColumn(
        "forged", folded_root(F.sha2(F.lit("x").cast("binary"), 256), F.col("proof"))
    ).withColumn("siblings", siblings_digest(F.col("proof"))).collect()
    assert sorted(r.leaf for r in got) == sorted(sha(row_text(r, COLUMNS)) for r in rows)
    for r in got:
        assert r.root == r.folded == root != r.forged
        assert r.subroot == subroots[groups.index(r.lang)]
        assert r.siblings == sha("".join(s.left + s.right for s in r.proof))


def test_manifest_of_one_row_and_of_none(spark):
    docs = documents(spark, ["only"])
    [row] = build_manifest(docs, COLUMNS).collect()
    assert row.leaf == row.subroot == row.root and row.proof == []
    assert docs.select(row_digest(*COLUMNS)).first()[0] == row.leaf
    assert build_manifest(docs.limit(0), COLUMNS).count() == 0
