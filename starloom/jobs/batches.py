"""Helpers for processing the review feed in batches."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_xor,
    col,
    lit,
    trunc,
    xxhash64,
    zeroifnull,
)


def compute_batch_fingerprint(feed: DataFrame) -> str:
    """Compute a fingerprint of the batch's distinct delivery ids, used to detect replays."""
    ids = feed.select("delivery_id").distinct()
    count, digest = ids.agg(
        F.count("*"), F.hex(zeroifnull(bit_xor(xxhash64("delivery_id"))))
    ).first()
    return f"deliveries-{count}-{digest}"


def split_by_month(feed: DataFrame) -> list[DataFrame]:
    """Split the feed into one batch per calendar month of ``received_at``, oldest first."""
    received_at = col("received_at")
    months = sorted(
        row[0]
        for row in feed.select(trunc(received_at.cast("date"), "month"))
        .distinct()
        .collect()
    )

    def filter_to_month(month_start: date) -> DataFrame:
        # Use a range filter on the raw column so the predicate is pushed down to the file scan.
        start, end = (
            add_months(lit(month_start), offset).cast("timestamp_ntz")
            for offset in (0, 1)
        )
        return feed.filter((received_at >= start) & (received_at < end))

    return [filter_to_month(month_start) for month_start in months]


def split_into_batches(feed: DataFrame) -> list[DataFrame]:
    """Split the feed with ``split_by_month``, or at the midpoint of its id range if it falls within one month."""
    monthly_batches = split_by_month(feed)
    if len(monthly_batches) > 1:
        return monthly_batches
    min_id, max_id = feed.agg(F.min("delivery_id"), F.max("delivery_id")).first()
    is_lower_half = col("delivery_id") <= ((min_id or 0) + (max_id or 0)) // 2
    return [feed.filter(is_lower_half), feed.filter(~is_lower_half)]


def get_candidate_duplicate_ids(stored_df: DataFrame, feed: DataFrame) -> DataFrame:
    """Return stored delivery ids within the batch's id range. Ids mostly increase, so the scan skips most files."""
    min_id, max_id = feed.agg(F.min("delivery_id"), F.max("delivery_id")).first()
    return stored_df.filter(col("delivery_id").between(min_id, max_id)).select(
        "delivery_id"
    )
