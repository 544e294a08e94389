"""Near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from marketbars.llm import ngram_join
from marketbars.operators.components import connected_components
from marketbars.llm.ngram_join import choose_bands, keep_one_per_group, near_duplicates

from tests.llm.corpus import documents, words


def grams(text: str) -> frozenset:
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    if not found:
        return frozenset()
    return frozenset(tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4)))


def brute_groups(rows) -> dict[int, int]:
    """Smallest id reachable through pairs of similarity 0.8 or more."""
    sets = [(i, grams(t)) for i, t in sorted(rows)]
    root = {i: i for i, _ in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for at, (i, a) in enumerate(sets):
        for j, b in sets[:at]:
            if a and b and 5 * len(a & b) >= 4 * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i: find(i) for i in root}


def brute_links(rows) -> dict[int, int]:
    """How many different n-gram sets are similar to that of each row."""
    sets = {i: grams(t) for i, t in rows}
    return {i: sum(a != b and bool(a and b) and 5 * len(a & b) >= 4 * len(a | b) for b in set(sets.values())) for i, a in sets.items()}


def edited(base: list[str], *positions: int) -> str:
    copy = list(base)
    for at in positions:
        copy[at] = f"new{at}"
    return " ".join(copy)


def test_groups_equal_brute_force(spark):
    base, other = words(1, 200), words(2, 60)
    texts = [
        " ".join(base),
        " ".join(base),
        " ".join(base).upper(),
        edited(base, 10),
        edited(base, 10, 80),
        edited(base, 10, 80, 150),
        edited(base, 10, 80, 150, 190, 40),
        edited(base, 1, 30, 60, 90, 120, 150, 180),
        " ".join(other),
        " ".join(other[:-2]),
        " ".join(words(3, 300)),
        "  three short\twords ",
        "three short words",
        "one",
        "",
        None,
        " \n\t ",
        "é" * 50_000 + " " + " ".join(words(4, 30_000)),
    ]
    got = {r.doc_id: r for r in near_duplicates(documents(spark, texts)).collect()}
    assert {i: r.group_id for i, r in got.items()} == brute_groups(enumerate(texts))
    assert got[0].n_copies == 3 and got[2].text_id == 0
    assert got[10].n_links == 0 and got[3].n_links > 0


def test_groups_of_the_documents_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    expected = brute_groups([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()])
    assert {r.doc_id: r.group_id for r in near_duplicates(docs).collect()} == expected


def test_large_group_of_near_copies_is_one_group(spark):
    base = words(5, 120)
    texts = [edited(base, i % 120, (i * 7 + 3) % 120) for i in range(400)]
    groups = near_duplicates(documents(spark, texts)).select("group_id").distinct().count()
    assert groups == len(set(brute_groups(enumerate(texts)).values()))


@pytest.mark.parametrize("block_sets", [1024, 20])
def test_links_of_near_copies_equal_brute_force(spark, monkeypatch, block_sets):
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", block_sets)
    base = words(6, 150)
    texts = [edited(base, i) for i in range(120)] + [edited(base, i, i + 40, 149) for i in range(20)]
    texts += [texts[0], " ".join(words(7, 80)), " ".join(words(7, 80)[1:]), "", None]
    got = {r.doc_id: r.n_links for r in near_duplicates(documents(spark, texts)).collect()}
    assert got == brute_links(enumerate(texts)) and sum(got.values()) >= 120 * 119


def test_repeated_rows_extra_columns_and_empty_table(spark):
    docs = documents(spark, ["a b c d e f", "a b c d e f", "z y x"]).withColumn("band", F.lit(1)).withColumn("id", F.lit("x"))
    kept = keep_one_per_group(docs.union(docs))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 2]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_null_and_repeated_ids_lose_no_text(spark):
    near = words(8, 100)
    texts = [" ".join(words(9, 50)), " ".join(words(10, 50)), " ".join(near), edited(near, 5), " ".join(words(11, 50)), " ".join(words(12, 50))]
    ids = [None, None, None, 3, 4, 4]
    docs = documents(spark, texts).withColumn("doc_id", F.element_at(F.array(*(F.lit(i).cast("bigint") for i in ids)), (F.col("doc_id") + 1).cast("int")))
    kept = {(r.doc_id, r.text) for r in keep_one_per_group(docs.union(docs)).collect()}
    assert kept == set(zip(ids, texts)) - {(3, texts[3])}


def test_bands_reach_the_recall():
    bands, rows = choose_bands(0.8, 0.999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999 and bands * rows <= 256
    with pytest.raises(ValueError):
        choose_bands(0.01, 0.999999, max_hashes=2)


def test_components_follow_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(1000, 1001 + i) for i in range(300)]
    edges = spark.createDataFrame([*chain, *star, (7000, 7000), (None, 3)], "a bigint, b bigint")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {i: 0 for i in range(41)} | {1000 + i: 1000 for i in range(301)} | {7000: 7000}
