"""Streaming alerts on the review feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, timestamp_seconds, unix_seconds, window

from starloom.functions.dates import epoch_seconds
from starloom.functions.ratings import (
    OUTLIER_THRESHOLD_STARS,
    is_negative,
    review_count,
)
from starloom.operators.outliers import filter_rating_outliers, product_means
from starloom.operators.prepare import clean_reviews, deduplicate_deliveries
from starloom.plans.merges import LatestVersionMerge
from starloom.plans.skew import skew_aware_join
from starloom.sources.stored_table import KeyedTable, StoredTable
from starloom.streaming.job import StreamJob


class RatingAlerts(StreamJob):
    """Flags deliveries whose rating is more than ``threshold`` stars from the product's historical mean."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold: float = OUTLIER_THRESHOLD_STARS,
    ):
        super().__init__(spark, folder)
        self.threshold = threshold
        self.means = StoredTable(
            spark, f"{folder}/means", "asin string, game_avg_rating double"
        )
        self.alerts = StoredTable(
            spark,
            f"{folder}/alerts",
            "delivery_id bigint, asin string, reviewerID string, overall double, game_avg_rating double, "
            "diff_from_avg double",
        )

    def load_history(self, raw_reviews_df: DataFrame) -> None:
        """Precompute and store each product's baseline mean rating, so that micro-batches never scan the history."""
        self.means.replace(product_means(clean_reviews(raw_reviews_df)))

    def transform(self, stream: DataFrame) -> DataFrame:
        if not self.means.exists():
            raise RuntimeError(
                "there are no product means to compare with; call load_history first"
            )
        return deduplicate_deliveries(stream, "asin", "reviewerID", "overall")

    def store(self, batch: DataFrame, label: str) -> None:
        self.alerts.append(
            filter_rating_outliers(
                skew_aware_join(batch, self.means.read(), ["asin"]), self.threshold
            ),
            label,
        )

    def read(self) -> DataFrame:
        return self.alerts.read()


class NegativeSurges(StreamJob):
    """Detects surges of negative ratings per product over sliding windows of arrival time.

    A window is a surge if it has at least ``min_negative`` negative ratings and they make up at least half the total.

    By default there is no watermark, so an out-of-order delivery still counts and can also end a surge.
    ``close_after`` sets a watermark delay, such as "7 days". Once the watermark passes a window, it is evicted from
    state and its stored result is final.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_negative: int = 5,
        window_duration: str = "24 hours",
        slide_duration: str = "6 hours",
        close_after: str | None = None,
    ):
        super().__init__(spark, folder)
        self.min_negative = min_negative
        self.window = window_duration
        self.slide = slide_duration
        self.close_after = close_after
        schema = "asin string, window_start bigint, review_count bigint, negative_count bigint"
        keys = ["asin", "window_start"]
        self.windows = KeyedTable(
            spark, f"{folder}/windows", schema, keys, LatestVersionMerge("review_count")
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        arrival_ts = timestamp_seconds(epoch_seconds("received_at"))
        deliveries = deduplicate_deliveries(
            stream, "asin", "overall", "received_at"
        ).withColumn("arrival", arrival_ts)
        return (
            (
                deliveries.withWatermark("arrival", self.close_after)
                if self.close_after
                else deliveries
            )
            .groupBy("asin", window("arrival", self.window, self.slide))
            .agg(review_count(), count_if(is_negative()).alias("negative_count"))
            # negative_count never decreases, so once a window passes this filter, all its later updates do too.
            .filter(col("negative_count") >= self.min_negative)
            .select(
                "asin",
                unix_seconds("window.start").alias("window_start"),
                "review_count",
                "negative_count",
            )
        )

    def store(self, batch: DataFrame, label: str) -> None:
        self.windows.upsert(batch, label)

    def read(self) -> DataFrame:
        return self.windows.read().filter(
            2 * col("negative_count") >= col("review_count")
        )
