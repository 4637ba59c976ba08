"""Product recommendations based on reviewer-product interactions.

Each product is linked to the product with the greatest reviewer overlap; the connected components form neighbourhoods.
A score estimates the probability that a reviewer reviews the product next. It blends the product's global review share
with its neighbourhood share, the latter weighted by the fraction of the reviewer's products in that neighbourhood.
Scores are monotonic in popularity within each neighbourhood and outside all of the reviewer's neighbourhoods, so the
top-N results are exact without scoring the full catalog for each reviewer.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    sequence,
    zeroifnull,
)

from starloom.functions.ratings import is_positive
from starloom.models.holdout import (
    FIRST_TEST_YEAR,
    Evaluation,
    Metrics,
    report_metrics,
    split_by_time,
)
from starloom.operators.affinity import similar_products
from starloom.operators.prepare import signed
from starloom.plans.components import component_labels
from starloom.plans.ranking import rank_all, top_per_group
from starloom.plans.scratch import materialize
from starloom.plans.skew import find_hot_keys, skew_aware_join, exclude_keys
from starloom.sources.published_table import PublishedTable

RECOMMENDATION_SCHEMA = "reviewerID string, rank int, asin string, score double"
LIST_LENGTH = 10

_NEIGHBOURHOOD_WEIGHT = 0.1
# Pseudocount added to each neighbourhood's total audience to discount chance overlaps.
_AUDIENCE_DAMPING = 10
_POSITIONS_PER_CHUNK = 1_000


def recommend(reviews: DataFrame, limit: int = LIST_LENGTH) -> DataFrame:
    """Return the top ``limit`` products for each reviewer, excluding those they have already reviewed."""
    return _build_recommendations(*_history(reviews), limit)


def evaluate(
    reviews: DataFrame,
    output_dir: str,
    first_test_year: int = FIRST_TEST_YEAR,
    limit: int = LIST_LENGTH,
) -> Evaluation:
    """Save recommendations built from earlier reviews and measure their hit rate on later positive reviews."""
    train_df, test_df = split_by_time(reviews, first_test_year)
    interactions, popularity = _history(train_df)
    table = PublishedTable(
        reviews.sparkSession, f"{output_dir}/recommendations", RECOMMENDATION_SCHEMA
    )
    table.replace(_build_recommendations(interactions, popularity, limit))
    return report_metrics(
        table.read(),
        _compute_hit_rates(table.read(), test_df, interactions, popularity, limit),
        output_dir,
    )


def _history(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return distinct interactions and product popularity (``audience`` size, ``share`` of total and rank ``place``).

    Interactions also include the product's rank (``place``) and the reviewer's product count (``products``).
    """
    pairs = materialize(signed(reviews).select("reviewerID", "asin").distinct(), "seen")
    audiences = pairs.groupBy("asin").agg(count("*").alias("audience"))
    shares = audiences.withColumn(
        "share", col("audience") / pairs.agg(count("*")).scalar()
    )
    popularity = materialize(
        rank_all(shares, [desc("audience"), asc("asin")], "place"), "popularity"
    )

    activity = pairs.groupBy("reviewerID").agg(count("*").alias("products"))
    interactions = skew_aware_join(
        pairs,
        activity,
        ["reviewerID"],
        hot=find_hot_keys(activity, ["reviewerID"], "products"),
    )
    interactions = skew_aware_join(
        interactions,
        popularity.select("asin", "place"),
        ["asin"],
        hot=find_hot_keys(popularity, ["asin"], "audience"),
    )
    return materialize(interactions, "owned"), popularity


def _build_recommendations(
    interactions: DataFrame, popularity: DataFrame, limit: int
) -> DataFrame:
    ranked = _with_neighbourhoods(interactions, popularity)
    local_interactions = skew_aware_join(
        interactions.drop("place"),
        ranked,
        ["asin"],
        hot=find_hot_keys(popularity, ["asin"], "audience"),
    )
    # Take ``limit`` candidates from each ranking, plus one for each already reviewed product that may be filtered out.
    interests = local_interactions.groupBy("reviewerID", "first", "end").agg(
        least(col("first") + count("*") + limit - 1, col("end")).alias("last"),
        F.sum(1 / col("products")).alias("interest"),
    )
    positions = _explode_position_ranges(interests).select(
        "reviewerID", "interest", col("place").alias("position")
    )
    local_candidates = skew_aware_join(positions, ranked, ["position"])
    max_excluded = count_if(col("place") <= col("products") + limit)
    rank_ranges = interactions.groupBy("reviewerID").agg(
        lit(1).cast("long").alias("first"), (max_excluded + limit).alias("last")
    )
    popular_candidates = skew_aware_join(
        _explode_position_ranges(rank_ranges), popularity, ["place"]
    )

    candidate_keys = ["reviewerID", "place", "asin"]
    score = (1 - _NEIGHBOURHOOD_WEIGHT) * F.max(
        "share"
    ) + _NEIGHBOURHOOD_WEIGHT * zeroifnull(F.max("pull"))
    candidates = (
        local_candidates.select(
            *candidate_keys,
            "share",
            (col("interest") * col("local_share")).alias("pull"),
        )
        .unionByName(
            popular_candidates.select(*candidate_keys, "share"),
            allowMissingColumns=True,
        )
        .unionByName(
            interactions.select(*candidate_keys, lit(True).alias("owned")),
            allowMissingColumns=True,
        )
        .groupBy(*candidate_keys)
        .agg(score.alias("score"), count("owned").alias("owned"))
        .filter(col("owned") == 0)
    )
    top_candidates = top_per_group(
        candidates, ["reviewerID"], [desc("score"), asc("place")], limit
    )
    return top_candidates.select("reviewerID", "rank", "asin", "score")


def _with_neighbourhoods(interactions: DataFrame, popularity: DataFrame) -> DataFrame:
    """Return the products that belong to a neighbourhood, with their ``local_share`` and ``position``.

    Each neighbourhood spans positions ``first`` through ``end``, ordered by popularity.
    """
    labels = component_labels(
        similar_products(interactions, limit=1).select("asin", "similar_asin")
    ).toDF("asin", "component")
    ranked = rank_all(
        popularity.join(labels, "asin"), [asc("component"), asc("place")], "position"
    )
    component_stats = ranked.groupBy("component").agg(
        F.min("position").alias("first"),
        F.max("position").alias("end"),
        F.sum("audience").alias("total"),
    )
    local_share = col("audience") / (col("total") + _AUDIENCE_DAMPING)
    with_shares = skew_aware_join(ranked, component_stats, ["component"]).withColumn(
        "local_share", local_share
    )
    return materialize(
        with_shares.drop("component", "audience", "total"), "neighbourhoods"
    )


def _explode_position_ranges(ranges: DataFrame) -> DataFrame:
    """Emit one row per ``place`` from ``first`` through ``last``, chunking long ranges across tasks."""
    ranges = materialize(ranges, "needed-places")
    extra_chunk_starts = sequence(
        col("first") + _POSITIONS_PER_CHUNK, "last", lit(_POSITIONS_PER_CHUNK)
    )
    long_ranges = ranges.filter(col("last") - col("first") >= _POSITIONS_PER_CHUNK)
    extra_chunks = long_ranges.withColumn("first", explode(extra_chunk_starts))
    chunk_positions = sequence(
        "first", least("last", col("first") + _POSITIONS_PER_CHUNK - 1)
    )
    return ranges.union(extra_chunks.repartition("reviewerID", "first")).withColumn(
        "place", explode(chunk_positions)
    )


def _compute_hit_rates(
    recommendations: DataFrame,
    test_df: DataFrame,
    interactions: DataFrame,
    popularity: DataFrame,
    limit: int,
) -> Metrics:
    """Compute model and baseline hit rates over known reviewers who positively rated a known product new to them."""
    pair_keys = ["reviewerID", "asin"]
    positives = signed(test_df).filter(is_positive()).select(*pair_keys).distinct()
    known_positives = skew_aware_join(
        positives,
        popularity.select("asin", "place"),
        ["asin"],
        hot=find_hot_keys(test_df, ["asin"]),
    )
    reviewer_hits = (
        exclude_keys(known_positives, interactions.select(*pair_keys))
        .join(recommendations.select(*pair_keys, "rank"), pair_keys, "left")
        .groupBy("reviewerID")
        .agg((count("rank") > 0).alias("hit"), F.min("place").alias("best_place"))
    )
    # In the popularity baseline, a product moves up one rank for each more popular product already reviewed.
    rank_by_popularity = col("best_place") - count_if(col("place") < col("best_place"))
    rates = (
        skew_aware_join(
            interactions.select("reviewerID", "place"), reviewer_hits, ["reviewerID"]
        )
        .groupBy("reviewerID", "hit", "best_place")
        .agg((rank_by_popularity <= limit).alias("popularity_hit"))
        .agg(
            count("*").alias("tested_reviewers"),
            avg(col("hit").cast("int")).alias("hit_rate"),
            avg(col("popularity_hit").cast("int")).alias("hit_rate_of_most_popular"),
        )
    )
    return rates.first().asDict()
