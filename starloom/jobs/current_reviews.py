"""Maintain a table of the latest review per product and reviewer."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from starloom import schemas
from starloom.jobs.batches import compute_batch_fingerprint, get_candidate_duplicate_ids
from starloom.plans.merges import LatestVersionMerge
from starloom.plans.skew import exclude_keys
from starloom.sources.stored_table import KeyedTable, StoredTable

REVIEW_KEY = ("asin", "reviewerID")
# Keep the latest review. Historical rows have null delivery fields, so feed rows take precedence on review time ties.
VERSION_ORDER = ("unixReviewTime", "received_at", "delivery_id", "overall")


def has_required_fields() -> Column:
    """Check whether the product id, reviewer id and rating are all non-null."""
    return (
        col("asin").isNotNull()
        & col("reviewerID").isNotNull()
        & col("overall").isNotNull()
    )


class CurrentReviews:
    """Current reviews stored under ``folder``, with a quarantine table for rows missing required fields."""

    def __init__(self, spark: SparkSession, folder: str):
        self._newest = LatestVersionMerge(*VERSION_ORDER, flags=["in_history"])
        schema = f"{schemas.DELIVERY}, in_history boolean"
        self.table = KeyedTable(
            spark, f"{folder}/current", schema, REVIEW_KEY, self._newest
        )
        self.set_aside = StoredTable(spark, f"{folder}/set_aside", schemas.DELIVERY)

    def load_history(self, raw_df: DataFrame) -> None:
        """Backfill the table from the raw review history. Subsequent calls are no-ops."""
        null_columns = {
            "delivery_id": lit(None).cast("bigint"),
            "received_at": lit(None).cast("timestamp_ntz"),
        }
        history = raw_df.withColumns(null_columns)
        self.set_aside.append(history.filter(~has_required_fields()), "history")
        write = self.table.upsert if self.table.exists() else self.table.replace
        write(self._versions(history, in_history=True), "history")

    def apply(self, feed: DataFrame) -> None:
        """Upsert a batch of deliveries without reading the stored reviews.

        Older versions never overwrite newer ones, replayed batches are skipped, and each invalid delivery is
        quarantined only once.
        """
        batch_id = compute_batch_fingerprint(feed)
        invalid_df = feed.filter(~has_required_fields())
        self.set_aside.append(
            exclude_keys(
                invalid_df.distinct(),
                get_candidate_duplicate_ids(self.set_aside.read(), invalid_df),
            ),
            batch_id,
        )
        self.table.upsert(self._versions(feed, in_history=False), batch_id)

    def read(self) -> DataFrame:
        """Return the current reviews, with ``action`` showing whether each was inserted, updated or kept."""
        action = (
            when(~col("in_history"), "inserted")
            .when(col("delivery_id").isNotNull(), "updated")
            .otherwise("kept")
        )
        return self.table.read().withColumn("action", action).drop("in_history")

    def _versions(self, df: DataFrame, in_history: bool) -> DataFrame:
        return self._newest(
            df.filter(has_required_fields()).withColumn("in_history", lit(in_history)),
            REVIEW_KEY,
        )
