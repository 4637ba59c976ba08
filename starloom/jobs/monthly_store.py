"""A review store partitioned by month, with a report that is refreshed only for the affected months."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, month, year

from starloom import schemas
from starloom.functions.dates import utc_date
from starloom.functions.ratings import review_count, rounded_mean
from starloom.jobs.batches import compute_batch_fingerprint
from starloom.operators.prepare import (
    clean_reviews,
    filter_dated_reviews,
    deduplicate_deliveries,
)
from starloom.plans.scratch import cached
from starloom.plans.sizes import shuffle_partitions
from starloom.plans.skew import find_hot_keys, with_salt, exclude_keys
from starloom.sources.stored_table import StoredTable

_MONTH = ("year", "month")
_REPORT_SCHEMA = "year int, month int, review_count bigint, avg_rating double, added_count bigint, refreshed boolean"


def _prepare_monthly_reviews(raw_df: DataFrame) -> DataFrame:
    return filter_dated_reviews(clean_reviews(raw_df)).withColumns(
        {"year": year(utc_date()), "month": month(utc_date())}
    )


def _month_index() -> Column:
    return col("year") * 12 + col("month")


def _build_monthly_report(reviews: DataFrame, refreshed: bool) -> DataFrame:
    aggregates = (
        review_count(),
        rounded_mean(),
        count("delivery_id").alias("added_count"),
    )
    return (
        reviews.groupBy(*_MONTH)
        .agg(*aggregates)
        .withColumn("refreshed", lit(refreshed))
    )


def _repartition_by_month(reviews: DataFrame) -> DataFrame:
    """Repartition by month to avoid small files, salting skewed months across multiple tasks."""
    salted_df = with_salt(reviews, find_hot_keys(reviews, _MONTH))
    return salted_df.repartition(shuffle_partitions(reviews), *_MONTH, "_slice").drop(
        "_slice"
    )


class MonthlyStore:
    """Reviews stored under ``folder``, partitioned by UTC review month, with a monthly summary report."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"delivery_id bigint, {schemas.REVIEW}, year int, month int"
        self.reviews = StoredTable(
            spark, f"{folder}/reviews", schema, partition_by=_MONTH
        )
        self.report = StoredTable(spark, f"{folder}/report", _REPORT_SCHEMA)

    def load_history(self, raw_df: DataFrame) -> None:
        """Backfill the reviews and report from the raw review history. Subsequent calls are no-ops."""
        self.reviews.append(
            _repartition_by_month(_prepare_monthly_reviews(raw_df)), "history"
        )
        self.report.replace(
            _build_monthly_report(self.reviews.read(), refreshed=False), "history"
        )

    def apply(self, feed: DataFrame) -> int:
        """Append new deliveries, refresh the report for the affected months and return the number of rows added.

        Other partitions are neither read nor written. The affected months are derived from the whole batch, so
        rerunning a batch also repairs a report left stale by an interrupted run.
        """
        deliveries = _prepare_monthly_reviews(
            deduplicate_deliveries(
                feed, *feed.drop("delivery_id", "received_at").columns
            )
        )
        months = [
            row[0]
            for row in _prepare_monthly_reviews(feed)
            .select(_month_index())
            .distinct()
            .collect()
        ]
        is_affected = _month_index().isin(months)

        stored_ids = self.reviews.read().filter(is_affected).select("delivery_id")
        with cached(exclude_keys(deliveries, stored_ids)) as new_deliveries:
            added_count = new_deliveries.count()
            if added_count:
                self.reviews.append(_repartition_by_month(new_deliveries))
        refreshed_df = _build_monthly_report(
            self.reviews.read().filter(is_affected), refreshed=True
        )
        self.report.replace(
            self.report.read().filter(~is_affected).unionByName(refreshed_df),
            compute_batch_fingerprint(feed),
        )
        return added_count
