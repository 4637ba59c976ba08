"""Model evaluation on a time-based holdout set."""

import json
import logging
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, try_divide, zeroifnull

from starloom.files import Location

logger = logging.getLogger(__name__)

FIRST_TEST_YEAR = 2017

_SCORE_DECIMALS = 5

Metrics = dict[str, float | int | None]


@dataclass(frozen=True)
class Evaluation:
    """Model output and evaluation metrics. A metric is None if it is undefined for the test set."""

    output: DataFrame
    quality: Metrics


def split_by_time(
    reviews: DataFrame, first_test_year: int = FIRST_TEST_YEAR
) -> tuple[DataFrame, DataFrame]:
    """Split into training and test sets at the start of ``first_test_year`` (UTC), dropping undated reviews."""
    is_before_cutoff = col("unixReviewTime") < int(
        datetime(first_test_year, 1, 1, tzinfo=UTC).timestamp()
    )
    return reviews.filter(is_before_cutoff), reviews.filter(~is_before_cutoff)


def compute_classification_metrics(scored: DataFrame) -> Metrics:
    """Compute row counts and the ROC AUC of ``score`` against ``label``, using a histogram of at most 100,001 bins."""
    histogram = scored.groupBy(
        floor(col("score") * 10**_SCORE_DECIMALS).alias("score")
    ).agg(
        count_if(col("label") == 1).alias("positives"),
        count_if(col("label") == 0).alias("negatives"),
    )
    positives = col("positives")
    negatives = col("negatives")
    negatives_ranked_below = (
        F.sum(negatives).over(Window.orderBy("score")) - negatives / 2
    )
    return (
        histogram.withColumn("wins", positives * negatives_ranked_below)
        .agg(
            zeroifnull(F.sum(positives + negatives)).alias("test_rows"),
            zeroifnull(F.sum(positives)).alias("positive_rows"),
            try_divide(
                F.sum("wins"), F.sum(positives).cast("double") * F.sum(negatives)
            ).alias("area_under_roc"),
        )
        .first()
        .asDict()
    )


def report_metrics(output: DataFrame, metrics: Metrics, output_dir: str) -> Evaluation:
    """Log the quality and store it beside the model, as ``quality.json``."""
    logger.info("quality of the model in %s: %s", output_dir, metrics)
    Location(output.sparkSession, f"{output_dir}/quality.json").create(
        json.dumps(metrics, indent=2).encode()
    )
    return Evaluation(output, metrics)
