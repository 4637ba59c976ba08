"""Update product scores incrementally from the feed without rereading the review history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starloom.jobs.batches import get_candidate_duplicate_ids
from starloom.operators.prepare import clean_reviews, deduplicate_deliveries
from starloom.operators.rankings import (
    mean_rating_from_totals,
    aggregate_product_totals,
)
from starloom.plans.merges import SumMerge
from starloom.plans.skew import exclude_keys
from starloom.sources.stored_table import KeyedTable, StoredTable


class IncrementalScores:
    """Per-product review counts and rating sums stored under ``folder``, with a ledger of processed deliveries.

    The ledger acts as a write-ahead log: new deliveries are appended to it first, then each part is merged into the
    totals under its own label. Each delivery is counted exactly once, even if batches overlap or the job is
    interrupted between the two steps.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = (
            "asin string, review_count bigint, rating_sum double, added_count bigint"
        )
        self.totals = KeyedTable(
            spark, f"{folder}/totals", schema, ["asin"], SumMerge()
        )
        self.ledger = StoredTable(
            spark, f"{folder}/ledger", "delivery_id bigint, asin string, overall double"
        )

    def load_history(self, raw_df: DataFrame) -> None:
        """Backfill the totals from the raw review history. Subsequent calls are no-ops."""
        write = self.totals.upsert if self.totals.exists() else self.totals.replace
        write(
            aggregate_product_totals(clean_reviews(raw_df)).withColumn(
                "added_count", lit(0).cast("bigint")
            ),
            "history",
        )

    def apply(self, feed: DataFrame) -> None:
        """Add each delivery in the batch to the totals as one review, skipping those already processed."""
        stored_ids = get_candidate_duplicate_ids(self.ledger.read(), feed)
        self.ledger.append(
            exclude_keys(deduplicate_deliveries(feed, "asin", "overall"), stored_ids)
        )
        applied_labels = {part.label for part in self.totals.parts()}
        for ledger_part in self.ledger.parts():
            if ledger_part.number not in applied_labels:
                increments = aggregate_product_totals(
                    self.ledger.read_parts([ledger_part])
                )
                self.totals.upsert(
                    increments.withColumn("added_count", col("review_count")),
                    ledger_part.number,
                )

    def read(self) -> DataFrame:
        """Return each product's review count, mean score and number of reviews added from the feed."""
        return self.totals.read().select(
            "asin",
            "review_count",
            mean_rating_from_totals().alias("avg_score"),
            "added_count",
        )
