"""Reports that match bars against the lookup tables around them (listings, venues, watchlists, fetch runs).

Watchlists, listings, venues and fetch runs are small next to the bars.
Each report first reduces the bars to one row per key with a partial
aggregation, so the join that follows is between two small tables and the
bars are shuffled once, already aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions.bar_time import parse_bar_time
from marketbars.operators.cleaning import normalize_ticker
from marketbars.operators.quality import coverage
from marketbars.operators.selection import watchlist_entries


def _best_worst(ret_col: str = "cumulative_return_percent"):
    """Best and worst ticker by a return; nulls ignored, ties to the first ticker."""
    ret = F.col(ret_col)
    best_key = F.when(ret.isNotNull(), F.struct((-ret).alias("r"), F.col("ticker").alias("t")))
    worst_key = F.when(ret.isNotNull(), F.struct(ret.alias("r"), F.col("ticker").alias("t")))
    return (
        F.min_by(F.col("ticker"), best_key).alias("best_ticker"),
        F.min_by(F.col("ticker"), worst_key).alias("worst_ticker"),
    )


def ingest_status(bars: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Per watchlist entry (normalised, distinct): loaded or missing, bars, dates."""
    entries = watchlist_entries(watchlists).select("list_name", "ticker")
    cov = coverage(bars)
    joined = entries.join(cov, "ticker", "left")
    return joined.select(
        "list_name",
        "ticker",
        F.when(F.col("bars").isNotNull(), "loaded").otherwise("missing").alias("status"),
        F.coalesce(F.col("bars"), F.lit(0)).cast("long").alias("bars"),
        "first_date",
        "last_date",
    )


def listing_mismatches(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Tickers with bars but no listing, and listings without bars."""
    traded = bars.groupBy("ticker").agg(F.count("*").alias("bars"))
    listed = listings.select("ticker").distinct().withColumn("_listed", F.lit(True))
    both = traded.join(listed, "ticker", "full_outer")
    issue = F.when(F.col("_listed").isNull(), "no_listing").when(F.col("bars").isNull(), "no_bars")
    return both.where(issue.isNotNull()).select(
        "ticker", issue.alias("issue"), F.coalesce(F.col("bars"), F.lit(0)).cast("long").alias("bars")
    )


def venue_coverage(bars: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Per venue: distinct tickers, bars and bar-time span; venues without bars too."""
    per_ticker = bars.groupBy("exchange_code", "ticker").agg(
        F.count("*").alias("n"), F.min("ts").alias("lo"), F.max("ts").alias("hi")
    )
    per_venue = per_ticker.groupBy("exchange_code").agg(
        F.count("*").alias("tickers"),
        F.sum("n").alias("bars"),
        F.min("lo").alias("first_ts"),
        F.max("hi").alias("last_ts"),
    )
    joined = exchanges.select("exchange_code", "exchange_name").join(per_venue, "exchange_code", "left")
    return joined.select(
        "exchange_code",
        "exchange_name",
        F.coalesce(F.col("tickers"), F.lit(0)).cast("long").alias("tickers"),
        F.coalesce(F.col("bars"), F.lit(0)).cast("long").alias("bars"),
        "first_ts",
        "last_ts",
    )


def sector_performance(summary: DataFrame, listings: DataFrame) -> DataFrame:
    """Per sector: tickers, mean cumulative return, best and worst ticker."""
    joined = summary.select("ticker", "cumulative_return_percent").join(
        listings.select("ticker", "sector"), "ticker", "inner"
    )
    best, worst = _best_worst()
    return joined.groupBy("sector").agg(
        F.count("*").alias("tickers"),
        F.avg("cumulative_return_percent").alias("mean_return_percent"),
        best,
        worst,
    )


def watchlist_performance(summary: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Per list: members with a summary row, missing tickers, mean, best and worst."""
    entries = watchlist_entries(watchlists).select("list_name", "ticker")
    joined = entries.join(
        summary.select("ticker", "cumulative_return_percent", F.lit(True).alias("_member")),
        "ticker",
        "left",
    )
    best, worst = _best_worst()
    return joined.groupBy("list_name").agg(
        F.count_if(F.col("_member").isNotNull()).alias("members"),
        F.count_if(F.col("_member").isNull()).alias("missing"),
        F.avg("cumulative_return_percent").alias("mean_return_percent"),
        best,
        worst,
    )


def batch_reconciliation(feed: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Per fetch run: rows landed, distinct records, quarantined, superseded, complete.

    A record (one ``seq``) is superseded when it is valid but another record
    of the same bar has a smaller ``seq``.

    Repeats of one record collapse in a partial aggregation by
    ``(batch_id, seq)`` before any shuffle; bar times are parsed after that
    exchange, and the smallest ``seq`` of each bar comes from a window keyed
    by ``(ticker, ts)``, which is bounded by the deliveries of one bar.
    """
    records = feed.groupBy("batch_id", "seq").agg(
        F.count("*").alias("_copies"),
        F.first(normalize_ticker(F.col("ticker"))).alias("_t"),
        F.first("bar_time").alias("bar_time"),
    )
    parsed = records.withColumn("ts", parse_bar_time(F.col("bar_time")))
    first_seq = F.min("seq").over(Window.partitionBy("_t", "ts"))
    per_record = parsed.select(
        "batch_id",
        "_copies",
        F.col("ts").isNull().alias("_bad"),
        (F.col("ts").isNotNull() & (F.col("seq") > first_seq)).alias("_superseded"),
    )
    per_batch = per_record.groupBy("batch_id").agg(
        F.sum("_copies").alias("rows_landed"),
        F.count("*").alias("distinct_records"),
        F.count_if("_bad").alias("quarantined"),
        F.count_if("_superseded").alias("superseded"),
    )
    joined = fetch_runs.join(per_batch, fetch_runs.run_id == per_batch.batch_id, "left")
    landed = F.coalesce(F.col("rows_landed"), F.lit(0)).cast("long")
    return joined.select(
        "run_id",
        "status",
        "rows_claimed",
        landed.alias("rows_landed"),
        F.coalesce(F.col("distinct_records"), F.lit(0)).cast("long").alias("distinct_records"),
        F.coalesce(F.col("quarantined"), F.lit(0)).cast("long").alias("quarantined"),
        F.coalesce(F.col("superseded"), F.lit(0)).cast("long").alias("superseded"),
        (landed >= F.col("rows_claimed")).alias("complete"),
    )
