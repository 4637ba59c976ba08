"""Streaming rating aggregates over the review feed.

Duplicate deliveries can arrive arbitrarily late, so seen ids are kept in state without a watermark. The library's own
session uses the RocksDB state store.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    current_timestamp,
    get,
    lit,
    sort_array,
    stddev_samp,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from starloom import schemas
from starloom.functions.dates import SECONDS_PER_DAY, epoch_seconds, utc_date
from starloom.functions.ratings import MAX_NEGATIVE_RATING, review_count
from starloom.jobs.current_reviews import REVIEW_KEY, has_required_fields
from starloom.operators.prepare import filter_dated_reviews, deduplicate_deliveries
from starloom.operators.rankings import mean_rating_from_totals
from starloom.plans.merges import SumMerge, LatestVersionMerge
from starloom.sources.stored_table import KeyedTable, StoredTable
from starloom.streaming.job import StreamJob

_MIN_TIMESTAMP = -(2**63)


class ProductScores(StreamJob):
    """Review count, mean score and standard deviation per product. Each batch upserts only the products it changed."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "asin string, review_count bigint, avg_score double, std_score double"
        self.scores = KeyedTable(
            spark,
            f"{folder}/scores",
            schema,
            ["asin"],
            LatestVersionMerge("review_count"),
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        agg_exprs = (
            review_count(),
            avg("overall").alias("avg_score"),
            stddev_samp("overall").alias("std_score"),
        )
        return (
            deduplicate_deliveries(stream_df, "asin", "overall")
            .groupBy("asin")
            .agg(*agg_exprs)
        )

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        self.scores.upsert(batch_df, batch_label)

    def read(self) -> DataFrame:
        return self.scores.read()


class CurrentRatings(StreamJob):
    """Product ratings based only on each reviewer's latest rating.

    The first streaming aggregation tracks the latest version of each review. It cannot tell which rating a newer
    version replaced, so a second one collects the review's rating history, with one entry per batch that changed it.
    A change subtracts the previous rating from the product's totals and adds the new one; duplicates and stale
    versions emit nothing. Each batch therefore touches only its own reviews.
    """

    output_mode = "update"
    # Spark rejects chained aggregations because a watermark could drop rows between them. This query has no watermark.
    settings = {
        "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
    }

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "asin string, review_count bigint, rating_sum double, negative_count bigint"
        )
        self.totals = KeyedTable(
            spark, f"{folder}/totals", schema, ["asin"], SumMerge()
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        event_time = coalesce("unixReviewTime", lit(_MIN_TIMESTAMP))
        # The timestamp is constant within a batch, even on retry. Negating it makes max() keep the earliest duplicate.
        batch_key = -unix_micros(current_timestamp())
        version = struct(
            event_time.alias("written"),
            "received_at",
            "delivery_id",
            "overall",
            batch_key.alias("batch"),
        )
        latest_df = (
            stream_df.filter(has_required_fields())
            .select(*REVIEW_KEY, version.alias("version"))
            .groupBy(*REVIEW_KEY)
            .agg(F.max("version").alias("version"), count("*").alias("deliveries"))
        )
        changed_df = latest_df.filter(col("version.batch") == batch_key)
        # The running delivery count orders a review's ratings without relying on the system clock.
        history_df = changed_df.groupBy(*REVIEW_KEY).agg(
            collect_list(struct("deliveries", "version.overall")).alias("held")
        )
        latest_first = sort_array("held", asc=False)["overall"]
        return history_df.select(
            "asin",
            get(latest_first, 1).alias("before"),
            get(latest_first, 0).alias("after"),
        )

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        def count_negative(rating_col: str) -> Column:
            return count_if(col(rating_col) <= MAX_NEGATIVE_RATING)

        deltas_df = batch_df.groupBy("asin").agg(
            count_if(col("before").isNull()).alias("review_count"),
            F.sum(col("after") - zeroifnull("before")).alias("rating_sum"),
            (count_negative("after") - count_negative("before")).alias(
                "negative_count"
            ),
        )
        self.totals.upsert(deltas_df, batch_label)

    def read(self) -> DataFrame:
        reviewer_count = col("review_count").alias("reviewer_count")
        return self.totals.read().select(
            "asin",
            reviewer_count,
            mean_rating_from_totals().alias("avg_rating"),
            "negative_count",
        )


class DailyActivity(StreamJob):
    """Review count and mean rating per review date. Late deliveries are counted and stored separately.

    Lateness is computed from each delivery's own timestamps. A watermark would make it depend on batch boundaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_delay_seconds: int = 7 * SECONDS_PER_DAY,
    ):
        super().__init__(spark, folder)
        self.max_delay_seconds = max_delay_seconds
        schema = "review_date date, review_count bigint, rating_sum double, late_count bigint"
        self.days = KeyedTable(
            spark, f"{folder}/days", schema, ["review_date"], SumMerge()
        )
        self.late = StoredTable(spark, f"{folder}/late", schemas.DELIVERY)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        is_late = (
            epoch_seconds("received_at") - col("unixReviewTime")
            > self.max_delay_seconds
        )
        # Only late deliveries carry the full record through the shuffle.
        flagged_df = filter_dated_reviews(stream_df).withColumn(
            "late_delivery", when(is_late, struct(*stream_df.columns))
        )
        return deduplicate_deliveries(
            flagged_df, "overall", "unixReviewTime", "late_delivery"
        )

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        is_late = col("late_delivery").isNotNull()
        daily_totals_df = batch_df.groupBy(utc_date().alias("review_date")).agg(
            count_if(~is_late).alias("review_count"),
            F.sum(when(~is_late, col("overall"))).alias("rating_sum"),
            count_if(is_late).alias("late_count"),
        )
        self.days.upsert(daily_totals_df, batch_label)
        self.late.append(
            batch_df.filter(is_late).select("late_delivery.*"), batch_label
        )

    def read(self) -> DataFrame:
        avg_rating = F.round(mean_rating_from_totals(), 2).alias("avg_rating")
        return self.days.read().select(
            "review_date", "review_count", avg_rating, "late_count"
        )
