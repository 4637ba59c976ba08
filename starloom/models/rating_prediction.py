"""Predict the rating a reviewer will give a product.

The prediction is the global mean plus a product bias and a reviewer bias. Most reviewers have too few reviews to learn
individual preferences from. Unseen IDs get a bias of zero.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    spark_partition_id,
    sqrt,
    zeroifnull,
)

from starloom.files import Location
from starloom.models.holdout import (
    FIRST_TEST_YEAR,
    Evaluation,
    report_metrics,
    split_by_time,
)
from starloom.operators.adjusted_ratings import fit_rating_biases, rating_pairs
from starloom.operators.prepare import signed
from starloom.plans.scratch import materialize
from starloom.plans.skew import find_hot_keys, skew_aware_join

LOWEST, HIGHEST = 1.0, 5.0


def train(
    reviews: DataFrame, model_path: str, damping: float = 4, iterations: int = 3
) -> None:
    """Fit the global mean and biases on ``reviews`` and save them to a new directory."""
    global_mean, product_biases, reviewer_biases = fit_rating_biases(
        rating_pairs(reviews), damping, iterations
    )
    product_biases.write.parquet(f"{model_path}/asin")
    reviewer_biases.write.parquet(f"{model_path}/reviewerID")
    global_mean = (LOWEST + HIGHEST) / 2 if global_mean is None else global_mean
    Location(reviews.sparkSession, f"{model_path}/mean.txt").create(
        repr(global_mean).encode()
    )


def predict(pairs: DataFrame, model_path: str) -> DataFrame:
    """Add a saved model's ``predicted_rating`` and a ``cold_start`` flag for an unseen ``asin`` or ``reviewerID``."""
    # Tag rows with their source partition so exact duplicates stay as well distributed in the second join as the first.
    scored = pairs.withColumn("_origin", spark_partition_id())
    for key in ("asin", "reviewerID"):
        biases = pairs.sparkSession.read.schema(f"{key} string, value double").parquet(
            f"{model_path}/{key}"
        )
        scored = skew_aware_join(
            scored,
            biases.toDF(key, f"_{key}"),
            [key],
            "left",
            find_hot_keys(pairs, [key]),
        )
    rating = (
        _load_training_mean(pairs, model_path)
        + zeroifnull("_asin")
        + zeroifnull("_reviewerID")
    )
    return scored.select(
        *pairs.columns,
        (col("_asin").isNull() | col("_reviewerID").isNull()).alias("cold_start"),
        least(greatest(rating, lit(LOWEST)), lit(HIGHEST)).alias("predicted_rating"),
    )


def evaluate(
    reviews: DataFrame, output_dir: str, first_test_year: int = FIRST_TEST_YEAR
) -> Evaluation:
    """Train on earlier ratings and compare the saved model's RMSE on later ratings with a training-mean baseline."""
    ratings = signed(reviews).filter(col("overall").between(LOWEST, HIGHEST))
    train_df, test_df = split_by_time(
        ratings.select("asin", "reviewerID", "unixReviewTime", "overall"),
        first_test_year,
    )
    model_path = f"{output_dir}/model"
    train(train_df, model_path)
    predictions = materialize(predict(test_df, model_path), "predictions")
    metrics = predictions.agg(
        count("*").alias("test_rows"),
        _root_mean_squared_error(col("predicted_rating")).alias("rmse"),
        _root_mean_squared_error(_load_training_mean(test_df, model_path)).alias(
            "rmse_of_training_mean"
        ),
    )
    return report_metrics(predictions, metrics.first().asDict(), output_dir)


def _load_training_mean(df: DataFrame, model_path: str) -> Column:
    return lit(float(Location(df.sparkSession, f"{model_path}/mean.txt").read_bytes()))


def _root_mean_squared_error(prediction: Column) -> Column:
    return sqrt(avg(F.pow(col("overall") - prediction, 2)))
