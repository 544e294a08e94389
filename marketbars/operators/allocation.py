"""How to split money over the tickers of a watchlist so that the whole fluctuates least."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.operators.selection import guarded_broadcast, watchlist_entries

MIN_RETURNS = 30
WEEKS_PER_YEAR = 52
WEIGHT_COLUMNS = ["list_name", "ticker", "weight", "volatility_percent", "equal_volatility_percent"]
WEIGHTS_SCHEMA = "list_name string, ticker string, weight double, volatility_percent double, equal_volatility_percent double"

# The weights are found in Python workers, which need only numpy and pandas.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def least_variance(covariance: np.ndarray) -> np.ndarray:
    """Weights of at least 0 that sum to 1 and give the smallest variance.

    They are the direction of the non-negative ``w`` with the smallest
    ``w'Cw + (sum(w) - 1)^2``, found by the active-set method: held tickers
    are solved for exactly, one joins while that lowers the sum, and those
    that would fall below 0 leave.
    """
    n = len(covariance)
    scale = covariance.diagonal().mean()
    gram = covariance / (scale or 1.0) + 1.0
    weights, held = np.zeros(n), np.zeros(n, dtype=bool)
    for _ in range(20 * n + 20):
        slope = np.where(held, -np.inf, 1.0 - gram @ weights)
        if slope.max() <= 1e-10:
            break
        held[slope.argmax()] = True
        while True:
            wanted = np.zeros(n)
            wanted[held] = np.linalg.lstsq(gram[np.ix_(held, held)], np.ones(held.sum()), rcond=None)[0]
            below = held & (wanted <= 0)
            if not below.any():
                break
            step = (weights[below] / (weights[below] - wanted[below] + 1e-300)).min()
            weights = weights + step * (wanted - weights)
            held &= weights > 1e-14
            weights[~held] = 0.0
        weights = wanted
    return weights / weights.sum()


def _weigh(prices: pd.DataFrame) -> pd.DataFrame:
    """The weights of one watchlist from its tickers' weekly closes."""
    table = prices.pivot(index="week", columns="ticker", values="close").sort_index().astype("float64").ffill()
    returns = table / table.shift(1) - 1.0
    returns = returns.loc[:, returns.notna().sum() >= MIN_RETURNS].dropna()
    returns = returns.loc[:, (returns.max() - returns.min()) > 1e-12]
    tickers = returns.columns.tolist()
    if not tickers:
        return pd.DataFrame(columns=WEIGHT_COLUMNS, dtype=object)
    x = returns.to_numpy()
    weights = least_variance(np.atleast_2d(np.cov(x, rowvar=False)))

    def volatility(split: np.ndarray) -> float:
        return float((x @ split).std(ddof=1) * np.sqrt(WEEKS_PER_YEAR) * 100)

    return pd.DataFrame({
        "list_name": prices["list_name"].iloc[0], "ticker": tickers, "weight": weights,
        "volatility_percent": volatility(weights), "equal_volatility_percent": volatility(np.full(len(tickers), 1 / len(tickers))),
    })


def least_risk_weights(bars: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Per watchlist, the weight of each ticker in the split with the least volatility, and that of equal parts.

    Bars shrink to one row per ticker and week before they meet the lists. One
    task then holds a list's weekly closes, whose size is that of the list. Tickers with
    fewer than ``MIN_RETURNS`` weekly returns, or with the same return in
    every shared week, get no row.
    """
    entries = watchlist_entries(watchlists).select("list_name", "ticker")
    listed = guarded_broadcast(entries.select("ticker").distinct())
    priced = F.when(F.col("close") > 0, F.col("ts"))
    weekly = (
        bars.join(listed, "ticker", "left_semi")
        .groupBy("ticker", F.trunc(F.to_date("ts"), "week").alias("week"))
        .agg(F.max_by("close", priced).alias("close"))
    )
    return weekly.join(entries, "ticker").groupBy("list_name").applyInPandas(_weigh, schema=WEIGHTS_SCHEMA)
