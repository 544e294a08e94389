"""Restricting clean bars: to a watchlist's tickers, and to a trailing period.

A watchlist is small user configuration; its normalised tickers join the
bars as a broadcast ``left_semi`` join, which never shuffles the bars. The
broadcast is guarded: a list beyond ``MAX_BROADCAST_TICKERS`` entries is
joined by the usual shuffle instead.

The look-back filter compares ``ts`` with literal bounds and runs before any
indicator window, so warm-up nulls and the return base restart at each
ticker's first kept bar. Over stored clean bars it reaches the Parquet scan;
over the raw feed, ``clean_bars`` takes it as a condition and applies it before
it looks for first arrivals.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.operators.cleaning import normalize_ticker

# Look-back periods and their length in months.
PERIOD_MONTHS = {"1mo": 1, "3mo": 3, "6mo": 6, "1y": 12, "2y": 24}
DEFAULT_PERIOD = "6mo"

# Largest ticker list joined by broadcast rather than by shuffle.
MAX_BROADCAST_TICKERS = 100_000


def watchlist_entries(watchlists: DataFrame, list_name: str | None = None) -> DataFrame:
    """Normalised, de-duplicated tickers per list, with their first position."""
    rows = watchlists if list_name is None else watchlists.where(F.col("list_name") == list_name)
    return rows.groupBy("list_name", normalize_ticker(F.col("ticker")).alias("ticker")).agg(
        F.min("position").alias("position")
    )


def guarded_broadcast(small: DataFrame, limit: int = MAX_BROADCAST_TICKERS) -> DataFrame:
    """Broadcast ``small`` only when its row count is within ``limit``."""
    return F.broadcast(small) if small.limit(limit + 1).count() <= limit else small


def select_tickers(bars: DataFrame, watchlists: DataFrame, list_name: str) -> DataFrame:
    """Clean bars of the tickers on one watchlist; an unknown list gives no rows."""
    wanted = watchlist_entries(watchlists, list_name).select("ticker")
    return bars.join(guarded_broadcast(wanted), "ticker", "left_semi")


def watchlist_tickers(bars: DataFrame, watchlists: DataFrame, list_name: str) -> list[str]:
    """A watchlist's tickers that have bars, in list order (first position wins).

    This is the short ticker list of a user's watchlist, brought to the driver
    to name output columns; it is bounded by the list, not by the data. The
    bars are filtered to the listed tickers before anything else, a filter
    Catalyst pushes below the cleaning window to the feed scan.
    """
    entries = watchlist_entries(watchlists, list_name).orderBy("position", "ticker").collect()
    return tickers_with_bars(bars, [r.ticker for r in entries])


def normalized_list(tickers: Sequence[str]) -> list[str]:
    """A ticker list as a user writes it: padded or lower-case symbols put right, each once, first mention counts."""
    return list(dict.fromkeys(t.strip(" ").upper() for t in tickers))


def tickers_with_bars(bars: DataFrame, listed: Sequence[str]) -> list[str]:
    """Those of the listed tickers that have bars, in the order of the list."""
    if not listed:
        return []
    present = {r.ticker for r in bars.where(F.col("ticker").isin(list(listed))).select("ticker").distinct().collect()}
    return [t for t in listed if t in present]


def default_as_of(bars: DataFrame) -> dt.date | None:
    """Date of the latest bar time (one scalar, from a partial aggregate)."""
    row = bars.agg(F.to_date(F.max("ts")).alias("d")).first()
    return row.d if row else None


def period_start(as_of: dt.date, period: str) -> dt.date:
    """``as_of`` minus the period's months, clamped to the end of a shorter month."""
    months = PERIOD_MONTHS[period]
    total = as_of.year * 12 + (as_of.month - 1) - months
    year, month = divmod(total, 12)
    month += 1
    next_month = dt.date(year + (month == 12), month % 12 + 1, 1)
    last_day = (next_month - dt.timedelta(days=1)).day
    return dt.date(year, month, min(as_of.day, last_day))


def _wall_clock(value: dt.datetime) -> F.Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def in_period(as_of: dt.date, period: str) -> F.Column:
    """Whether a bar's ``ts`` lies in the look-back period that ends at ``as_of``."""
    start = dt.datetime.combine(period_start(as_of, period), dt.time())
    end = dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time())
    return (F.col("ts") >= _wall_clock(start)) & (F.col("ts") < _wall_clock(end))


def lookback_bars(
    bars: DataFrame, period: str = DEFAULT_PERIOD, as_of: dt.date | None = None
) -> DataFrame:
    """Clean bars with ``start <= date(ts) <= as_of``, both ends inclusive."""
    if as_of is None:
        as_of = default_as_of(bars)
    return bars if as_of is None else bars.where(in_period(as_of, period))


def periods_of_bar(as_of: dt.date) -> F.Column:
    """Array of the look-back periods (ending at ``as_of``) that hold a bar."""
    labels = [F.when(in_period(as_of, name), F.lit(name)) for name in PERIOD_MONTHS]
    return F.filter(F.array(*labels), lambda x: x.isNotNull())
