"""Review length statistics and their relationship to rating. Empty text has length 0; null text is excluded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    signum,
    stddev_pop,
    try_divide,
    when,
)

from starloom.functions.ratings import review_count, rounded_mean
from starloom.functions.text import (
    LENGTH_EDGES,
    LENGTH_LABELS,
    length_bucket,
    word_count,
)


def _filter_non_null_text(reviews: DataFrame) -> DataFrame:
    """Drop rows with null text. Filtering on length is equivalent, but the text column allows predicate pushdown."""
    return reviews.filter(
        col(
            "reviewText" if "reviewText" in reviews.columns else "reviewText_length"
        ).isNotNull()
    )


def length_vs_rating(
    reviews: DataFrame,
    edges: Sequence[int] = LENGTH_EDGES,
    labels: Sequence[str] = LENGTH_LABELS,
) -> DataFrame:
    """Return the review count, mean rating and mean length per text length bucket, lowest mean rating first."""
    length = col("reviewText_length")
    return (
        _filter_non_null_text(reviews)
        .groupBy(length_bucket(length, edges, labels).alias("text_length_bin"))
        .agg(review_count(), rounded_mean(), F.round(avg(length)).alias("avg_length"))
        .orderBy("avg_rating", "text_length_bin")
    )


def text_statistics(reviews: DataFrame) -> DataFrame:
    """Return one row with the number of review texts, their mean length and their mean word count."""
    return _filter_non_null_text(reviews).agg(
        count("*").alias("text_count"),
        avg("reviewText_length").alias("avg_review_length"),
        avg(word_count("reviewText")).alias("avg_word_count"),
    )


def length_rating_correlation(reviews: DataFrame) -> DataFrame:
    """Return one row with the Pearson correlation of length and rating, which is null if either is constant."""
    stddev_product = stddev_pop("reviewText_length") * stddev_pop("overall")
    correlation = try_divide(covar_pop("reviewText_length", "overall"), stddev_product)
    clamped_correlation = when(F.abs(correlation) > 1, signum(correlation)).otherwise(
        correlation
    )
    return _filter_non_null_text(reviews).agg(
        review_count(), clamped_correlation.alias("correlation")
    )
