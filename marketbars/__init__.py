"""Daily market-bar analytics on Spark.

Cleans a landed vendor feed of daily OHLCV bars, checks its quality, derives
returns, moving averages, volatility and RSI per ticker, and builds
summaries, rankings, cross-ticker correlations and signals, all as
DataFrame plans that Catalyst optimises and Spark distributes.
"""

__version__ = "0.1.0"
