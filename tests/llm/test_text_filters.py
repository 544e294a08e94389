"""Line dedup, quality rules, credentials and page rules against plain Python on small made-up rows."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from marketbars.llm.line_dedup import drop_repeated_lines, dropped_lines, keep_bitmaps
from marketbars.llm.quality_rules import STATISTICS, apply_rules, text_statistics
from marketbars.llm.secret_scan import scan_secrets
from marketbars.llm.url_filter import judge_urls
from tests.llm.corpus import documents, words

ASCII_SPACE = " \t\n\x0b\f\r"
LOWER = {c: c + 32 for c in range(65, 91)}
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def deduplicated(texts: list) -> dict[int, str]:
    keys = [[line.strip(ASCII_SPACE).translate(LOWER) for line in (t or "").split("\n")] for t in texts]
    owner: dict[str, int] = {}
    for i, found in enumerate(keys):
        for key in found:
            owner.setdefault(key, i)
    return {
        i: "\n".join(line for line, key in zip((t or "").split("\n"), keys[i]) if len(key) < 10 or owner[key] == i)
        for i, t in enumerate(texts)
    }


def test_repeated_lines_go_but_for_the_first_document(spark):
    long = "\n".join(f"line number {i} of a long text" for i in range(200))
    texts = [
        "A shared line here\nshort\nA shared line here",
        "  a SHARED line HERE \nshort\nits own line stays",
        "É shared line with accents\n\n",
        "é shared line with accents\nÉ SHARED line with accents",
        long,
        long + "\nand one more line\n",
        None,
        "",
        "\n",
    ]
    docs = documents(spark, texts).withColumn("position", F.lit(1))
    changed = drop_repeated_lines(docs)
    assert changed.columns == docs.columns
    got = {r.doc_id: r for r in changed.collect()}
    assert {i: r.text for i, r in got.items()} == deduplicated(texts)
    assert all(r.n_chars == len(r.text) for r in got.values())
    bitmaps = {r.id: r.dropped for r in keep_bitmaps(docs).select("id", dropped_lines(F.col("keep")).alias("dropped")).collect()}
    assert bitmaps == {1: 1, 3: 1, 5: 200}
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def measured(text: str | None) -> tuple:
    text = text or ""
    found, seen, repeated = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    windows = Counter(tuple(found[i : i + 8]) for i in range(len(found) - 7))
    covered = {i + j for i in range(len(found) - 7) if windows[tuple(found[i : i + 8])] > 1 for j in range(8)}
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)


def test_statistics_and_verdicts(spark):
    run = " ".join(words(1, 12))
    texts = [" ".join(words(i, 60)) for i in range(40)]
    texts += [" ".join(w + "%%#" for w in words(i, 60)) for i in range(40, 50)]
    texts += [f"{run} {run} x {run}", "a\na\n\n \n \na b\na b", "é ü\tñ # |", "", None, "one"]
    docs = documents(spark, texts)
    got = {r.doc_id: tuple(r[name] for name in STATISTICS) for r in text_statistics(docs).collect()}
    assert got == {i: measured(t) for i, t in enumerate(texts)}
    labels = spark.createDataFrame([(i, int(i < 40), 0) for i in range(50)], "doc_id bigint, quality int, toxic int")
    kept = {r.doc_id for r in apply_rules(docs, labels).where("kept").collect()}
    assert kept == set(range(40))
    assert apply_rules(docs.limit(0), labels).count() == 0


def test_rules_learn_from_word_length_and_repeated_lines(spark):
    # Made-up texts without any symbol: ordinary ones, some of endless words, and some that say every short line twice.
    ordinary = [" ".join(words(i, 60)) for i in range(300)]
    endless = [" ".join(w * 12 for w in words(1000 + i, 60)) for i in range(10)]
    doubled = ["\n".join(" ".join(words(2000 + i, 60)[j // 2 * 3 : j // 2 * 3 + 3]) for j in range(40)) for i in range(10)]
    docs = documents(spark, ordinary + endless + doubled)
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(320)], "doc_id bigint, quality int")
    judged = apply_rules(docs, labels)
    assert judged.where("base_failed").isEmpty()
    kept = {r.doc_id for r in judged.where("kept").collect()}
    # No ordinary text goes. A poor one stays if an ordinary one is set apart as early.
    assert kept >= set(range(300))
    assert len(kept & set(range(300, 310))) < 5 and len(kept & set(range(310, 320))) < 5


def test_credentials_and_their_owners(spark):
    # All credentials below are made up for the test.
    copied, owned = "AKIA" + "Q7" * 8, "0123456789abcdef" * 2
    texts = [
        f"é key {copied} and token: 'abc' Password = \"hunter2x\"",
        f"{copied} again",
        f"api_key={owned}",
        "nothing here",
        None,
        "password: token = abcdefgh",
    ]
    got = {r.doc_id: [(s.kind, s.start, s.end, s.live) for s in r.secrets] for r in scan_secrets(documents(spark, texts)).collect()}
    at = texts[0].index("Password")
    assert got == {
        0: [("access", 6, 26, False), ("assign", at, len(texts[0]) - 1, True)],
        1: [("access", 0, 20, False)],
        2: [("assign", 0, 40, True), ("hex", 8, 40, True)],
        3: [],
        4: [],
        5: [],
    }


def test_rules_reach_aliases_and_allow_wins(spark):
    urls = [
        "https://a.shop.org/x",
        "http://m.a.shop.org/x/?q=1",
        "https://b.net/old",
        "https://c.info/new",
        "https://d.info/",
        "HTTP://Ads.Example.COM/en/1",
        "no address",
        None,
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    rules = spark.createDataFrame(
        [("a.shop.org", "/x/", "block"), ("b.net", "/", "block"), ("d.info", "/", "allow"), ("com", "/", "allow"), ("example.com", "/en/", "block")],
        "host string, path string, action string",
    )
    links = spark.createDataFrame([("https://b.net/old", "https://c.info/new")], "source string, target string")
    verdict = {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages, rules, links).collect()}
    assert verdict[0] == (None, "block") and verdict[1] == ("a.shop.org/x/", "block")
    assert verdict[2] == ("b.net/", "block") and verdict[3] == (None, "block")
    assert verdict[4] == ("d.info/", "allow") and verdict[5] == ("example.com/en/", "block")
    assert verdict[6] == verdict[7] == (None, "allow")
    more = links.union(spark.createDataFrame([("https://c.info/new", "https://d.info/")], links.schema))
    assert {r.page_id: r.verdict for r in judge_urls(pages, rules, more).collect()}[3] == "allow"
