"""Date and time expressions for epoch seconds, independent of the session and host time zones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def to_local_timestamp(epoch_column: str, zone: str | Column = "UTC") -> Column:
    """Convert epoch seconds to a ``timestamp_ntz`` in the given time zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    utc_timestamp = F.timestamp_add("SECOND", F.col(epoch_column), epoch)
    if isinstance(zone, str) and zone == "UTC":
        return utc_timestamp
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_timestamp)


def to_utc_date(epoch_column: str = "time") -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(
        F.floor(F.col(epoch_column) / SECONDS_PER_DAY).cast("int")
    )


def floor_to_period(period_seconds: int, epoch_column: str = "time") -> Column:
    """Round epoch seconds down to a multiple of ``period_seconds``."""
    return F.col(epoch_column) - F.pmod(F.col(epoch_column), F.lit(period_seconds))
