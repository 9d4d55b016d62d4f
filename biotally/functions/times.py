"""UTC timestamp arithmetic, formatting and parsing, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW_SECONDS = 120
HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400
MICROS_PER_SECOND = 1_000_000

WINDOW_DURATION = f"{WINDOW_SECONDS} seconds"


def floor_time(instant: Column, seconds: int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned window of the given length."""
    micros = F.unix_micros(instant)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(seconds * MICROS_PER_SECOND))
    )


def shift_time(instant: Column, seconds: Column | int) -> Column:
    """Add a whole number of elapsed seconds to a timestamp."""
    return F.timestamp_micros(
        F.unix_micros(instant) + F.lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def _epoch_timestamp_ntz() -> Column:
    """Return the Unix epoch in UTC as a ``TIMESTAMP_NTZ`` literal."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / DAY_SECONDS).cast("int")
    )


def label_datetime(instant: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    return F.timestamp_add(
        "SECOND", F.unix_seconds(instant), _epoch_timestamp_ntz()
    ).cast("string")


def label_clock(instant: Column) -> Column:
    """Format a timestamp as ``HH:mm`` in UTC."""
    return F.substring(label_datetime(instant), -8, 5)


def parse_datetime(label: Column) -> Column:
    """Parse a UTC datetime string into a timestamp, or return null if it is invalid."""
    return F.timestamp_seconds(
        (label.try_cast("timestamp_ntz") - _epoch_timestamp_ntz()).cast("long")
    )
