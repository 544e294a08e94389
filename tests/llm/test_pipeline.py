"""The whole corpus pipeline on a small folder of tables."""

from __future__ import annotations

import corpus_pipeline


def test_all_stages_run_and_keep_whole_rows(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    tokens = corpus_pipeline.run(spark, sf0001)
    ids = [r.doc_id for r in tokens.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) and 0 < len(ids) < docs.count()
    # Only a document whose every line another one holds can end up without tokens.
    lines = {r.doc_id: {line.strip().lower() for line in r.text.split("\n")} for r in docs.collect()}
    for r in tokens.where("size(token_ids) = 0").collect():
        assert lines[r.doc_id] <= set().union(*(found for i, found in lines.items() if i != r.doc_id))
