"""Machine learning queries. Predictive models train on reviews before 2017 and use later reviews as a holdout set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.models import classifiers, recommendations, segments, suspicion, topics
from starloom.models import rating_prediction as rating_model
from starloom.plans.scratch import create_scratch_folder
from starloom.queries.common import load_prepared_reviews


def sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each holdout review is positive, using only its text."""
    scored_df = classifiers.SENTIMENT.evaluate(
        load_prepared_reviews(spark, data_dir), create_scratch_folder(spark, "model")
    ).output
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def helpful_review_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each holdout review reaches five helpful votes, from features known when posted."""
    return classifiers.HELPFULNESS.evaluate(
        load_prepared_reviews(spark, data_dir), create_scratch_folder(spark, "model")
    ).output


def rating_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the star rating of each holdout review, using only its product and reviewer."""
    return rating_model.evaluate(
        load_prepared_reviews(spark, data_dir), create_scratch_folder(spark, "model")
    ).output


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products to each known reviewer, excluding those they have already reviewed."""
    return recommendations.evaluate(
        load_prepared_reviews(spark, data_dir), create_scratch_folder(spark, "model")
    ).output


def reviewer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all reviewers into five segments by activity, rating tendency, verified purchases and review length."""
    return segments.segment_reviewers(
        load_prepared_reviews(spark, data_dir), create_scratch_folder(spark, "segments")
    )


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract review topics, with each topic's top terms, share of reviews and mean rating."""
    return topics.extract_review_topics(load_prepared_reviews(spark, data_dir))


def suspicious_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each review for signs of manipulation and include the contributing signals."""
    return suspicion.score_suspicious_reviews(load_prepared_reviews(spark, data_dir))
