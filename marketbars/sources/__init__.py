"""Readers for the landed tables and writers for the exported results."""

from marketbars.sources.tables import (
    BAR_FEED_SCHEMA,
    CLEAN_BAR_COLUMNS,
    CLEAN_BARS_SCHEMA,
    read_bar_feed,
    read_exchanges,
    read_fetch_runs,
    read_listings,
    read_table,
    read_watchlists,
    table_path,
)

__all__ = [
    "BAR_FEED_SCHEMA",
    "CLEAN_BAR_COLUMNS",
    "CLEAN_BARS_SCHEMA",
    "read_bar_feed",
    "read_exchanges",
    "read_fetch_runs",
    "read_listings",
    "read_table",
    "read_watchlists",
    "table_path",
]
