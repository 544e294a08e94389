"""The whole analysis of one ticker list: the daily run, then eight questions answered from what it wrote."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketbars.operators import selection, signals
from marketbars.plans import daily_etl
from marketbars.plans.jobs import first_list_name
from marketbars.session import work_dir
from marketbars.sources import exports


@dataclass(frozen=True)
class Question:
    """A query over one written table, the order of its rows and the column that sums it up."""

    table: str
    answer: Callable[[DataFrame], DataFrame]
    order: tuple[Column | str, ...]
    value: str


def _highest(column: str) -> Column:
    return F.col(column).desc_nulls_last()


def questions() -> dict[str, Question]:
    """The questions by name, but for the correlation matrix, whose columns depend on the tickers."""
    largest_move = F.abs("daily_return_percent").desc_nulls_last()
    return {
        "performance_ranking": Question(
            "performance_summary", signals.performance_ranking, (_highest("cumulative_return_percent"), "ticker"), "cumulative_return_percent"
        ),
        "risk_return": Question("performance_summary", signals.risk_return, (_highest("sharpe_proxy"), "ticker"), "sharpe_proxy"),
        "rsi_signals": Question("performance_summary", signals.rsi_signals, (_highest("rsi_14"), "ticker"), "rsi_14"),
        "top_movers_direction": Question("top_movers", signals.top_movers_direction, (largest_move, "ticker", "date"), "daily_return_percent"),
        "liquidity_ranking": Question("performance_summary", signals.liquidity_ranking, (_highest("avg_volume"), "ticker"), "avg_volume_millions"),
        "trend_signals": Question("enriched", signals.trend_signals, ("ticker", F.col("date").desc()), "close"),
        "monthly_returns": Question("enriched", signals.monthly_returns, ("ticker", "month"), "monthly_return_percent"),
    }


def _numbered(name: str, answer: DataFrame, order: Sequence[Column | str], value: Column) -> DataFrame:
    # One task numbers an answer: it has at most a row per listed ticker and month, or 30 a ticker.
    position = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    return answer.select(F.lit(name).alias("query"), position.alias("position"), "ticker", value.cast("double").alias("value"))


def analytics_report(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    tickers: Sequence[str] | None = None,
    list_name: str | None = None,
    period: str = selection.DEFAULT_PERIOD,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Run the daily job for a ticker list and answer every question from its written outputs.

    The list is given directly or by a watchlist's name (default: the first by
    alphabet). Each answer is written in full under ``answers`` in the run's
    folder. Returns their rows one below the other, each with its place and main value.
    """
    out_dir = out_dir or work_dir(spark, "analysis")
    if tickers is None:
        # Without any watchlist there is nothing to analyse, rather than everything.
        list_name = list_name or first_list_name(spark, folder) or ""
    label = daily_etl.new_run_label()
    daily_etl.daily_bar_etl(spark, folder, out_dir, list_name, period, as_of, label, tickers)
    written = daily_etl.written_tables(spark, out_dir, label)
    answers = os.path.join(exports.run_dir(out_dir, label), "answers")
    rows = []
    for name, question in questions().items():
        answer = exports.store(question.answer(written[question.table]), os.path.join(answers, name))
        rows.append(_numbered(name, answer, question.order, F.col(question.value)))
    matrix = exports.store_csv(written["correlation_matrix"], os.path.join(answers, "correlation_matrix"))
    names = matrix.columns[1:]
    own = F.coalesce(F.lit(None).cast("double"), *(F.when(F.col("ticker") == t, F.col(f"`{t}`")) for t in names))
    place = F.array_position(F.array(*map(F.lit, names)).cast("array<string>"), F.col("ticker"))
    rows.append(_numbered("correlation_matrix", matrix, [place], own))
    report = rows[0]
    for more in rows[1:]:
        report = report.unionByName(more)
    return report
