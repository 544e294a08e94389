"""Find credentials in texts and tell copied examples from those of a single owner."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.session import work_dir
from marketbars.sources.exports import store


@dataclass(frozen=True)
class Kind:
    """A kind of credential: its pattern, and the group and length that its value must have."""

    name: str
    pattern: str
    group: int
    min_chars: int


KINDS = (
    Kind(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Kind("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    Kind("hex", r"[0-9a-f]{24,}", 0, 24),
)
# Long runs of letters and digits that no other kind claims; their owners decide.
OPAQUE = Kind("opaque", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{20,}", 0, 20)

# A value with more owners than this is an example that people copy.
MAX_LIVE_OWNERS = 1


def _matches(text: Column, kind: Kind, order: int) -> Column:
    """All matches of a kind with their places, in code points, end exclusive.

    The text between matches and the matches themselves alternate, so running
    sums of their lengths give the places.
    """
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.group))
    between = F.split(text, kind.pattern)
    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("spans"))

    def place(state: Column, item: Column) -> Column:
        begin = state["end"] + F.char_length(item["before"])
        end = begin + F.char_length(item["match"])
        span = F.struct(begin.alias("start"), end.alias("end"), item["value"].alias("value"))
        return F.struct(end.alias("end"), F.concat(state["spans"], F.array(span)).alias("spans"))

    items = F.arrays_zip(
        F.slice(between, 1, F.size(found)).alias("before"), found.alias("match"), values.alias("value")
    )
    spans = F.aggregate(items, start, place, lambda state: state["spans"])
    spans = F.transform(
        F.filter(spans, lambda s: F.char_length(s["value"]) >= kind.min_chars),
        lambda s: F.struct(
            s["start"], F.lit(order).alias("order"), s["end"], F.lit(kind.name).alias("kind"),
            F.sha2(s["value"].cast("binary"), 256).alias("value_hash"),
        ),
    )
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string,value_hash:string>>")
    return F.when(F.regexp_like(text, F.lit(kind.pattern)), spans).otherwise(none)


def find_candidates(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with ``candidates``: every credential-like span by start, then kind, its value hashed."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    kinds = [*KINDS, OPAQUE]
    spans = F.flatten(F.array(*(_matches(text, kind, order) for order, kind in enumerate(kinds))))
    return docs.withColumn("candidates", F.array_sort(spans)).drop(text_col)


def ownership(candidates: DataFrame, id_col: str, owner_col: str) -> DataFrame:
    """Per value hash: in how many repositories and with how many owners it stands, and whether it looks live.

    A value that one owner alone uses looks live; one that several owners have
    is an example that spread. A null owner counts as one owner.
    """
    value = candidates.select(
        F.col(id_col).alias("repository"),
        F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"),
        F.explode("candidates.value_hash").alias("value_hash"),
    )
    # Distinct pairs first: a value copied within one owner costs one row per task.
    per_owner = value.distinct().groupBy("value_hash", "owner").agg(F.count("*").alias("repositories"))
    return (
        per_owner.groupBy("value_hash")
        .agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners"))
        .withColumn("live", F.col("owners") <= MAX_LIVE_OWNERS)
    )


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source") -> DataFrame:
    """Credentials of every document.

    Returns one row per row of ``docs``: ``id_col`` and ``secrets``, an array
    of ``start``, ``order``, ``end``, ``kind``, ``value_hash``, ``repositories``,
    ``owners`` and ``live``. Known kinds are always listed; opaque runs of
    letters and digits only where they belong to a single owner and no known
    kind covers them. Each document counts as a repository of its owner.

    A null or empty text has none. Repeated rows are scanned each.
    """
    found = find_candidates(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(owner_col).alias("owner")))
    # Written once, since three branches read them; only hashes of the values reach the disk.
    found = store(found, work_dir(docs.sparkSession, "credentials"))
    owners = ownership(found, "id", "owner")
    some = found.where(F.size("candidates") > 0)
    # Copies of one text have equal candidates, so each list is judged once.
    spans = some.select("candidates").distinct().select("candidates", F.explode("candidates").alias("span"))
    known = F.filter("candidates", lambda c: c["order"] < len(KINDS))
    covered = F.exists(known, lambda c: (c["start"] < F.col("span.end")) & (c["end"] > F.col("span.start")))
    judged = (
        spans.withColumn("value_hash", F.col("span.value_hash"))
        .join(owners, "value_hash")
        .where((F.col("span.order") < len(KINDS)) | (F.col("live") & ~covered))
        .groupBy("candidates")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct("span.start", "span.order", "span.end", "span.kind", "value_hash", "repositories", "owners", "live")
                )
            ).alias("secrets")
        )
    )
    empty = F.array().cast(judged.schema["secrets"].dataType)
    # Most texts have no candidate; a second key spreads these over all tasks.
    own_hash = F.xxhash64("candidates")
    spread = F.when(F.size("candidates") > 0, own_hash).otherwise(F.xxhash64("id"))
    keyed = found.withColumn("spread", spread)
    return keyed.join(judged.withColumn("spread", own_hash), ["candidates", "spread"], "left").select(
        F.col("id").alias(id_col), F.coalesce("secrets", empty).alias("secrets")
    )


def _listed(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def secret_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: credentials of each known kind, a digest of their places, and all places."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    secrets = F.col("secrets")

    def count(name: str) -> Column:
        return F.size(F.filter(secrets, lambda s: s["kind"] == name)).cast("bigint").alias(f"n_{name}")

    known = F.filter(secrets, lambda s: s["order"] < len(KINDS))
    return scan_secrets(docs).select(
        "doc_id",
        *(count(kind.name) for kind in KINDS),
        F.sha2(_listed(known).cast("binary"), 256).alias("base_sha256"),
        _listed(secrets).alias("spans"),
        F.size(F.filter(secrets, lambda s: s["live"])).cast("bigint").alias("n_live"),
    )
