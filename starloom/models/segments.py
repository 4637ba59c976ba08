"""Behavioural segmentation of reviewers."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    ln,
    log1p,
    stddev_pop,
    struct,
    zeroifnull,
)

from starloom.functions.ratings import review_count
from starloom.operators.prepare import signed
from starloom.plans.scratch import materialize
from starloom.sources.published_table import PublishedTable

SEGMENT_FEATURES = ("activity", "generosity", "verification", "wordiness")
SEGMENT_SCHEMA = "segment int, reviewer_count bigint, " + ", ".join(
    f"{name} double" for name in SEGMENT_FEATURES
)

_ROUNDING_TOLERANCE = 1e-12


def reviewer_features(reviews: DataFrame) -> DataFrame:
    """Compute each reviewer's review count, mean rating, share of verified purchases and mean text length."""
    return (
        signed(reviews)
        .groupBy("reviewerID")
        .agg(
            review_count(),
            avg("overall").alias("avg_rating"),
            (count_if("verified") / count("*")).alias("verified_share"),
            avg(zeroifnull("reviewText_length")).alias("avg_length"),
        )
    )


def _standardize_features(features: DataFrame) -> dict[str, Column]:
    """Return the non-constant features scaled to zero mean and unit variance, log-transforming long-tailed ones first."""
    feature_exprs = (
        ln("review_count"),
        col("avg_rating"),
        col("verified_share"),
        log1p("avg_length"),
    )
    moments = features.agg(
        *(struct(avg(expr), stddev_pop(expr)) for expr in feature_exprs)
    ).first()
    return {
        name: (expr - mean) / stddev
        for name, expr, (mean, stddev) in zip(SEGMENT_FEATURES, feature_exprs, moments)
        if stddev and stddev > _ROUNDING_TOLERANCE
    }


def segment_reviewers(
    reviews: DataFrame,
    summary_path: str,
    num_segments: int = 5,
    seed: int = 7,
    max_iterations: int = 100,
) -> DataFrame:
    """Assign each reviewer a ``segment`` using k-means, and save each segment's size and centroid."""
    features = materialize(reviewer_features(reviews), "reviewer-features")
    scaled_features = _standardize_features(features)
    points = features.withColumns(
        {name: scaled_features.get(name, lit(0.0)) for name in SEGMENT_FEATURES}
    )
    if scaled_features:
        points = VectorAssembler(
            inputCols=list(scaled_features), outputCol="point"
        ).transform(points)
        estimator = KMeans(
            featuresCol="point",
            predictionCol="segment",
            k=num_segments,
            seed=seed,
            tol=0.005,
        )
        assignments = estimator.setMaxIter(max_iterations).fit(points).transform(points)
    else:
        assignments = points.withColumn("segment", lit(0))
    summary = assignments.groupBy("segment").agg(
        count("*").alias("reviewer_count"),
        *(avg(name).alias(name) for name in SEGMENT_FEATURES),
    )
    PublishedTable(reviews.sparkSession, summary_path, SEGMENT_SCHEMA).replace(summary)
    return assignments.select(*features.columns, "segment")
