"""Review rankings and statistics based on helpful votes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count_if,
    desc,
    get,
    size,
    try_divide,
    when,
)

from starloom.functions.ratings import (
    is_negative,
    is_positive,
    rating_band,
    review_count,
)
from starloom.functions.votes import MIN_HELPFUL_VOTES, vote_count
from starloom.operators.rankings import RANKING_LENGTH
from starloom.plans.ranking import first_per_group, top_n


def most_votes_first() -> list[Column]:
    """Return the sort order of the helpful-votes report."""
    return [desc("vote_count"), asc("asin"), asc("overall")]


def _filter_by_min_votes(
    reviews: DataFrame, min_votes: int, parse_thousands: bool
) -> DataFrame:
    with_vote_count = reviews.filter(col("vote").isNotNull()).withColumn(
        "vote_count", vote_count(parse_thousands)
    )
    return with_vote_count.filter(col("vote_count") >= min_votes)


def helpful_votes_analysis(
    reviews: DataFrame,
    min_votes: int = MIN_HELPFUL_VOTES,
    limit: int = RANKING_LENGTH,
    parse_thousands: bool = False,
) -> DataFrame:
    """Return the top reviews by helpful votes. Values like ``1,234`` count only with ``parse_thousands``."""
    helpful_reviews = _filter_by_min_votes(reviews, min_votes, parse_thousands).select(
        "asin", "overall", "vote_count"
    )
    return top_n(helpful_reviews, most_votes_first(), limit)


def most_helpful_per_product(
    reviews: DataFrame, min_votes: int = MIN_HELPFUL_VOTES
) -> DataFrame:
    """Return each product's most helpful positive and most helpful negative review, preferring the latest on ties."""
    candidates = _filter_by_min_votes(
        reviews.filter(is_positive() | is_negative()), min_votes, parse_thousands=True
    ).select(
        "asin",
        rating_band().alias("band"),
        "vote_count",
        "reviewerID",
        "overall",
        "unixReviewTime",
        "summary",
    )
    tiebreakers = map(asc_nulls_last, ("reviewerID", "overall", "summary"))
    return first_per_group(
        candidates,
        ["asin", "band"],
        [desc("vote_count"), desc("unixReviewTime"), *tiebreakers],
    )


def helpfulness_by_rating(reviews: DataFrame) -> DataFrame:
    """Return the fraction of useful votes per rating, ignoring invalid ``helpful`` pairs."""
    useful_votes = get("helpful", 0)
    total_votes = get("helpful", 1)
    has_valid_votes = (
        (size("helpful") == 2)
        & useful_votes.between(0, total_votes)
        & (total_votes > 0)
    )
    return (
        reviews.groupBy("overall")
        .agg(
            review_count(),
            count_if(has_valid_votes).alias("voted_count"),
            F.sum(when(has_valid_votes, useful_votes).otherwise(0)).alias(
                "useful_votes"
            ),
            F.sum(when(has_valid_votes, total_votes).otherwise(0)).alias("total_votes"),
        )
        .withColumn("useful_share", try_divide("useful_votes", "total_votes"))
    )
