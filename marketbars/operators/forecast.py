"""Forecast of each ticker's volatility over its next 30 bars, learned from all tickers' past."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HORIZON = 30
FEATURES = ("volatility_30d_percent", "usual", "before")

# With fewer past bars than this, a regression would learn the fate of a few tickers.
MIN_LEARNED = 1_000


def volatility_series(volatility: DataFrame) -> DataFrame:
    """Every bar with what is known of its ticker's volatility so far, and what it became ``HORIZON`` bars later."""
    series = Window.partitionBy("ticker").orderBy("ts")
    v = F.col("volatility_30d_percent")
    return volatility.select(
        "ticker",
        "ts",
        v,
        F.avg(v).over(series.rowsBetween(Window.unboundedPreceding, 0)).alias("usual"),
        F.coalesce(F.lag(v, HORIZON).over(series), v).alias("before"),
        F.lead(v, HORIZON).over(series).alias("actual_percent"),
        F.lead("ts", HORIZON).over(series).alias("actual_ts"),
    )


def volatility_forecast(series: DataFrame, months: int = 12) -> DataFrame:
    """Forecasts for the bars of the last ``months``, by a regression on all the bars before.

    Volatility returns to what is usual for its ticker; the regression learns
    from every ticker how fast. It works on logarithms, so that a few wild
    bars don't decide. ``series`` comes from ``volatility_series`` and is read
    more than once. Only bars whose outcome was known at the cut are learned from. With
    fewer than ``MIN_LEARNED`` of them, each forecast is the ticker's mean volatility so far.
    """
    cut = series.agg(F.add_months(F.to_date(F.max("ts")), -months).alias("cut")).first().cut
    known = series.where(F.col("volatility_30d_percent").isNotNull())
    past = known.where((F.to_date("actual_ts") <= F.lit(cut)) & F.col("actual_percent").isNotNull())
    recent = known.where(F.to_date("ts") > F.lit(cut))
    forecast = F.col("usual")
    if past.limit(MIN_LEARNED).count() == MIN_LEARNED:
        logs = past.select(*(F.log1p(name).alias(name) for name in (*FEATURES, "actual_percent")))
        vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        model = LinearRegression(labelCol="actual_percent", solver="normal", regParam=1e-6).fit(vectors.transform(logs))
        terms = (F.log1p(name) * float(weight) for name, weight in zip(FEATURES, model.coefficients))
        forecast = F.expm1(sum(terms, F.lit(float(model.intercept))))
    return recent.select(
        "ticker",
        "ts",
        "volatility_30d_percent",
        F.greatest(forecast, F.lit(0.0)).alias("forecast_percent"),
        "actual_percent",
    )
