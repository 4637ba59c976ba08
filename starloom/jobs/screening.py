"""Quarantine reviews from reviewer rings and review bursts so that reports can exclude them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    spark_partition_id,
    struct,
    try_divide,
    unix_date,
    when,
)

from starloom import schemas
from starloom.functions.dates import utc_epoch_day
from starloom.jobs.ingest import review_table
from starloom.operators.activity import review_bursts
from starloom.operators.affinity import ring_acts
from starloom.operators.prepare import clean_reviews
from starloom.operators.rankings import (
    MIN_REVIEWS,
    RANKING_LENGTH,
    best_rated_first,
    mean_rating_from_totals,
    compute_product_ratings,
)
from starloom.plans.ranking import with_row_number, top_n
from starloom.plans.scratch import materialize, materialized
from starloom.plans.sizes import broadcast_if_small
from starloom.plans.skew import find_hot_keys, skew_aware_join
from starloom.sources.published_table import PublishedTable

RING, BURST = "ring", "burst"


def with_quarantine_reason(reviews: DataFrame) -> DataFrame:
    """Add a ``reason`` column with the first quarantine rule that each cleaned review matches, or null.

    Both rules are evaluated against the full input:

    - ``ring``: a reviewer directly linked to the author gave the product the same rating on the same UTC day.
    - ``burst``: the review is explicitly unverified, and its product had a burst of reviews on that day.
    """
    ring_keys = ["reviewerID", "asin", "overall", "day"]
    burst_keys = ["asin", "day"]
    ring_activity = materialize(
        ring_acts(reviews).withColumn("in_ring", lit(True)), "ring-acts"
    )
    bursts = review_bursts(reviews).select(
        "asin", unix_date("review_date").alias("day")
    )
    bursts = materialize(bursts.withColumn("in_burst", lit(True)), "bursts")
    # Carrying the source partition id keeps exact duplicates as well distributed in the second join as in the first.
    keyed_reviews = reviews.withColumns(
        {"day": utc_epoch_day(), "origin": spark_partition_id()}
    )
    flagged = skew_aware_join(keyed_reviews, ring_activity, ring_keys, "left")
    flagged = skew_aware_join(
        flagged, bursts, burst_keys, "left", find_hot_keys(keyed_reviews, burst_keys)
    )
    reason = when(col("in_ring"), RING).when(col("in_burst") & ~col("verified"), BURST)
    return flagged.select(*reviews.columns, reason.alias("reason"))


class ScreenedReviews:
    """The ``passed`` and ``quarantine`` review tables under ``folder``. Reports read ``passed`` as Parquet."""

    def __init__(self, spark: SparkSession, folder: str):
        self.passed = review_table(spark, f"{folder}/passed")
        self.quarantine = PublishedTable(
            spark, f"{folder}/quarantine", f"{schemas.REVIEW}, reason string"
        )

    def screen(self, raw_reviews: DataFrame) -> None:
        """Clean and screen raw reviews, overwriting both tables. Both are staged before either is published."""
        with materialized(
            with_quarantine_reason(clean_reviews(raw_reviews)), "screened"
        ) as screened:
            staged_passed = self.passed.draft(
                screened.filter(col("reason").isNull()).drop("reason")
            )
            staged_quarantine = self.quarantine.draft(
                screened.filter(col("reason").isNotNull())
            )
        self.quarantine.publish(staged_quarantine)
        self.passed.publish(staged_passed)

    def impact(self) -> DataFrame:
        """Return each product's quarantine counts, plus its mean rating and rank before and after screening."""
        reviews = self.passed.read().unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        passed_rating = when(col("reason").isNull(), col("overall"))
        passed_aggs = (
            count(passed_rating).alias("review_count"),
            F.sum(passed_rating).alias("rating_sum"),
        )
        totals = reviews.groupBy("asin").agg(
            count("*").alias("review_count"),
            F.sum("overall").alias("rating_sum"),
            *(
                count_if(col("reason") == reason).alias(f"{reason}_count")
                for reason in (RING, BURST)
            ),
            struct(*passed_aggs).alias("passed"),
        )
        totals = materialize(totals, "screened-totals")
        return (
            totals.join(_rank_products(totals, "rank_before"), "asin", "left")
            .join(
                _rank_products(totals.select("asin", "passed.*"), "rank_after"),
                "asin",
                "left",
            )
            .select(
                *(
                    "asin",
                    "review_count",
                    mean_rating_from_totals().alias("avg_score"),
                    "ring_count",
                    "burst_count",
                ),
                try_divide("passed.rating_sum", "passed.review_count").alias(
                    "screened_score"
                ),
                *("rank_before", "rank_after"),
            )
        )


def _rank_products(totals: DataFrame, rank_column: str) -> DataFrame:
    ranking = top_n(
        compute_product_ratings(totals, MIN_REVIEWS), best_rated_first(), RANKING_LENGTH
    )
    return broadcast_if_small(
        with_row_number(ranking, best_rated_first(), rank_column).select(
            "asin", rank_column
        ),
        RANKING_LENGTH,
    )
