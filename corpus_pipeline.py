"""From raw documents to training tokens: five stages, each written before the next one starts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketbars.llm import bpe_codec, decontamination, line_dedup, ngram_join, quality_classifier
from marketbars.operators.selection import guarded_broadcast
from marketbars.session import checkpoint_dir, work_dir


def select_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the classifier rejects."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rejected = quality_classifier.grade_and_select(docs, labels).where("not kept").select("doc_id")
    checkpoint_dir(spark)
    return docs.join(guarded_broadcast(rejected.checkpoint()), "doc_id", "left_anti").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the lines that a document with a smaller id holds already."""
    return line_dedup.drop_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return ngram_join.keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold an item of the benchmark."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document that is left."""
    return bpe_codec.encode_texts(docs, bpe_codec.read_vocabulary())


STAGES = [
    ("quality classifier", select_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's rows are written as Parquet and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
