"""Expressions and aggregates for the star rating column, ``overall``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, lit, when

MIN_POSITIVE_RATING = 4.0
MAX_NEGATIVE_RATING = 2.0
OUTLIER_THRESHOLD_STARS = 2.0


def is_positive(min_rating: float = MIN_POSITIVE_RATING) -> Column:
    """Check whether the rating is at least ``min_rating``."""
    return col("overall") >= min_rating


def is_negative(max_rating: float = MAX_NEGATIVE_RATING) -> Column:
    """Check whether the rating is at most ``max_rating``."""
    return col("overall") <= max_rating


def rating_band() -> Column:
    """Classify the rating as ``positive`` or ``negative``, or null for neutral ratings."""
    return when(is_positive(), "positive").when(is_negative(), "negative")


def review_count() -> Column:
    """Count the rows in a group, aliased as ``review_count``."""
    return F.count("*").alias("review_count")


def rounded_mean(output_col: str = "avg_rating", places: int = 2) -> Column:
    """Compute a group's mean rating, rounded half up for reporting: 41/40 becomes 1.03."""
    return F.round(avg("overall"), places).alias(output_col)


def count_and_mean(weight: str | None = None) -> tuple[Column, Column]:
    """Return the ``review_count`` and ``avg_rating`` aggregates. For histogram rows, ``weight`` is the count column."""
    if weight is None:
        return review_count(), rounded_mean()
    mean = F.sum(col("overall") * col(weight)) / F.sum(weight)
    return F.sum(weight).alias("review_count"), F.round(mean, 2).alias("avg_rating")


def sample_variance(weight: str | None = None) -> Column:
    """Compute the sample variance of ratings, with optional frequency weights. Null for fewer than two ratings.

    The sum and sum of squares of star ratings are exact, so unlike ``var_samp`` the result is independent of
    partitioning and rounds deterministically.
    """
    rating = col("overall")
    count = (F.count(rating) if weight is None else F.sum(weight)).cast("double")
    weighted_rating = rating if weight is None else rating * col(weight)
    numerator = count * F.sum(weighted_rating * rating) - F.sum(
        weighted_rating
    ) * F.sum(weighted_rating)
    return when(count > 1, greatest(numerator, lit(0.0)) / (count * (count - 1)))


def deviation_from_mean(mean_col: str) -> Column:
    """Return the rating minus ``mean_col``, rounded to 2 decimal places."""
    return F.round(col("overall") - col(mean_col), 2)
