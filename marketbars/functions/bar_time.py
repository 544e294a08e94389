"""Parse the vendor's bar time into a UTC instant without a zone.

Vendors deliver the local midnight of a trading day with its UTC offset,
``2024-01-02T00:00:00-05:00``, or the same instant in UTC,
``2024-01-02T05:00:00Z``. Both must map to the same UTC timestamp. The parse
is built from the text alone, so the session time zone never enters:
the local wall-clock time is read as a ``timestamp_ntz`` and the offset is
subtracted in minutes.

A value is valid when it has exactly that shape, names a real date and time,
and its offset is at most 18 hours. Anything else is quarantined upstream.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text shape: date, 'T', time, then 'Z' or a signed hh:mm offset.
BAR_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})\z"

# Largest offset accepted, in minutes (18 hours).
MAX_OFFSET_MINUTES = 18 * 60


def _part(text: Column, start: int, length: int) -> Column:
    return F.substring(text, start, length).try_cast("int")


def parse_bar_time(text: Column) -> Column:
    """Return the UTC ``timestamp_ntz`` of a bar time, or null when invalid."""
    shaped = F.coalesce(text.rlike(BAR_TIME_PATTERN), F.lit(False))
    # One cast reads the whole local time; it is null for a date or time that does not exist.
    local = F.substring(text, 1, 19).try_cast("timestamp_ntz")
    zone = F.substring(text, 20, 6)
    offset_hours = _part(text, 21, 2)
    offset_minutes = _part(text, 24, 2)
    magnitude = offset_hours * 60 + offset_minutes
    signed = F.when(zone == "Z", F.lit(0)).otherwise(
        F.when(F.substring(text, 20, 1) == "-", -magnitude).otherwise(magnitude)
    )
    offset_ok = (zone == "Z") | ((offset_minutes < 60) & (magnitude <= MAX_OFFSET_MINUTES))
    valid = shaped & offset_ok
    return F.when(valid, F.timestamp_add("MINUTE", -signed, local))


def elapsed_micros(start: Column, end: Column) -> Column:
    """Microseconds from one ``timestamp_ntz`` to another, whatever the session time zone.

    The difference of two zone-free timestamps is an interval; its exact length
    is its whole seconds plus the fraction of the last one.
    """
    apart = end.cast("timestamp_ntz") - start.cast("timestamp_ntz")
    days, hours, minutes = (F.extract(F.lit(unit), apart).cast("bigint") for unit in ("DAY", "HOUR", "MINUTE"))
    seconds = (F.extract(F.lit("SECOND"), apart) * 1_000_000).cast("bigint")
    return ((days * 24 + hours) * 60 + minutes) * 60_000_000 + seconds


def bar_time_reason(text: Column) -> Column:
    """Quarantine reason for an invalid bar time."""
    blank = text.isNull() | (F.trim(text) == "")
    return F.when(blank, F.lit("missing_time")).otherwise(F.lit("bad_time"))
