"""Weekday and fixed-length period expressions, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000

# Weekday names, indexed by weekday number (0 to 6).
WEEKDAYS = [
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
]


def weekday_name(weekday: Column) -> Column:
    """Return the name for a weekday number, or null if it is outside 0 to 6."""
    return F.get(F.lit(WEEKDAYS), weekday)


def period_start(timestamp: Column, seconds: int) -> Column:
    """Truncate ``timestamp`` to the start of its fixed-length period, aligned to the Unix epoch."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(seconds * MICROS_PER_SECOND))
    )


def add_seconds(timestamp: Column, seconds: int) -> Column:
    """Add ``seconds`` to ``timestamp``."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * MICROS_PER_SECOND)
