"""Remove lines that an earlier document already holds, by bitmaps of the lines to keep."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MIN_KEY_CHARS = 10
# A very common line is cut into this many groups of documents before its first
# occurrence is looked up, so that no task receives all of its rows.
DOCUMENT_BLOCKS = 256

_ASCII_SPACE = " \t\n\x0b\f\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends, A-Z in lower case."""
    key = F.btrim(line, F.lit(_ASCII_SPACE))
    ascii_only = F.octet_length(key) == F.char_length(key)
    return F.when(ascii_only, F.lower(key)).otherwise(F.translate(key, _UPPER, _UPPER.lower()))


def keep_bitmaps(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_key_chars: int = MIN_KEY_CHARS
) -> DataFrame:
    """For each document that loses lines, a compressed bitmap of the lines it keeps.

    Returns ``id``, ``text_hash`` and ``keep``: an array of ``word`` and
    ``bits``, where bit i of word w stands for line 64 * w + i and is 1 if that
    line stays. Words without a dropped line are left out, and so are documents
    without one.

    A line's key of at least ``min_key_chars`` characters stays only in the
    document with the smallest id that holds it, there as often as it occurs.
    Occurrences travel as hashes and positions, never as text. They are
    range-partitioned by hash and sorted by document and position, and each
    task streams over them, remembering the first document of each hash. That
    happens within blocks of documents first and between the blocks' first
    documents after.

    Rows with a null id keep all their lines.
    """
    line = docs.select(
        F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("text_hash"),
        F.posexplode(_lines(F.col(text_col))).alias("position", "line"),
    ).where(F.col("id").isNotNull())
    found = (
        line.withColumn("key", _line_key(F.col("line")))
        .where(F.char_length("key") >= min_key_chars)
        .select(
            F.xxhash64("key").alias("key_hash"),
            F.hash("key").alias("key_check"),
            F.pmod(F.hash("id"), F.lit(DOCUMENT_BLOCKS)).alias("block"),
            "id",
            "text_hash",
            "position",
        )
    )
    key = ["key_hash", "key_check"]
    in_block = Window.partitionBy(*key, "block").orderBy("id", "position")
    ranged = found.repartitionByRange(*key, "block").withColumn("first_id", F.first("id").over(in_block))
    repeated = ranged.where("id > first_id")
    between_blocks = Window.partitionBy(*key).orderBy("id", "position")
    heads = ranged.where("id = first_id").drop("first_id").withColumn("first_id", F.first("id").over(between_blocks))
    dropped = repeated.union(heads.where("id > first_id").select(repeated.columns))

    bit = F.expr("shiftleft(1L, position % 64)")
    return (
        dropped.groupBy("id", "text_hash", F.floor(F.col("position") / 64).cast("int").alias("word"))
        .agg(F.bitwise_not(F.bit_or(bit)).alias("bits"))
        .groupBy("id", "text_hash")
        .agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("keep"))
    )


def kept_text(text: Column, keep: Column) -> Column:
    """The lines of ``text`` that the bitmap ``keep`` keeps; all of them where it is null."""
    lines = _lines(text)
    words = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(lines) - 1) / 64).cast("int")),
        lambda word: F.coalesce(F.get(F.filter(keep, lambda k: k["word"] == word), F.lit(0))["bits"], F.lit(-1)),
    )

    def stays(words: Column) -> Column:
        return F.filter(lines, lambda _, i: F.getbit(F.get(words, F.floor(i / 64).cast("int")), i % 64) == 1)

    kept = F.get(F.transform(F.array(words), lambda w: F.array_join(stays(w), "\n")), F.lit(0))
    return F.when(keep.isNull(), F.coalesce(text, F.lit(""))).otherwise(kept)


def dropped_lines(keep: Column) -> Column:
    """How many lines the bitmap drops."""
    return F.coalesce(
        F.aggregate(keep, F.lit(0).cast("bigint"), lambda total, k: total + F.bit_count(F.bitwise_not(k["bits"]))),
        F.lit(0).cast("bigint"),
    )


def with_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one more column, ``keep``: the document's bitmap, null if no line goes."""
    bitmaps = keep_bitmaps(docs, id_col, text_col)
    return (
        docs.alias("docs")
        .join(
            bitmaps.alias("bitmaps"),
            (F.col(f"docs.{id_col}") == F.col("bitmaps.id")) & (F.xxhash64(f"docs.{text_col}") == F.col("bitmaps.text_hash")),
            "left",
        )
        .select("docs.*", "bitmaps.keep")
    )


def line_dedup_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, how many go, and the digest of the text that stays."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return with_bitmaps(docs).select(
        "doc_id",
        F.size(_lines(F.col("text"))).cast("bigint").alias("n_lines"),
        dropped_lines(F.col("keep")).alias("n_dropped"),
        F.sha2(kept_text(F.col("text"), F.col("keep")).cast("binary"), 256).alias("kept_sha256"),
    )


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents without repeated lines; ``n_chars`` follows the new text."""
    columns = docs.columns
    text = kept_text(F.col("text"), F.col("keep"))
    changed = with_bitmaps(docs).withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("bigint"))
    return changed.select(columns)
