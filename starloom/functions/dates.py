"""UTC date and timestamp conversions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    floor,
    timestamp_seconds,
    when,
)

SECONDS_PER_DAY = 86_400

# Spark stores timestamps as 64-bit microsecond counts.
_MAX_EPOCH_SECONDS = (2**63 - 1) // 1_000_000


def _null_if_out_of_range(seconds_col: str) -> Column:
    return when(
        col(seconds_col).between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS),
        col(seconds_col),
    )


def utc_timestamp(seconds_col: str = "unixReviewTime") -> Column:
    """Convert epoch seconds to a timestamp, returning null instead of failing on overflow."""
    return timestamp_seconds(_null_if_out_of_range(seconds_col))


def utc_epoch_day(seconds_col: str = "unixReviewTime") -> Column:
    """Convert epoch seconds to whole days since 1970-01-01 UTC."""
    return floor(_null_if_out_of_range(seconds_col) / SECONDS_PER_DAY).cast("int")


def utc_date(seconds_col: str = "unixReviewTime") -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(utc_epoch_day(seconds_col))


def epoch_seconds(timestamp_col: str) -> Column:
    """Convert a ``timestamp_ntz`` column in UTC to exact, fractional epoch seconds."""
    return (col(timestamp_col) - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast(
        "decimal(18,6)"
    )
