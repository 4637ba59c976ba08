"""Report definitions: how each report is computed, and the schema and sort order used to write and read it."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col

from starloom.operators import (
    activity,
    lengths,
    outliers,
    rankings,
    statistics,
    votes,
    words,
)
from starloom.plans.ranking import top_n

PRODUCT_SCORES_SCHEMA = "asin string, avg_score double, review_count bigint"

_COUNT_AND_MEAN_SCHEMA = "review_count bigint, avg_rating double"


@dataclass(frozen=True)
class Report:
    """Definition of a report with a bounded row count.

    ``needs`` selects the input to ``compute``: prepared reviews whose text is not read (``facts``), prepared reviews
    with text (``texts``), word frequencies per band (``words``) or the calendar histogram per verified flag
    (``histogram``). ``compute`` is None for reports that require inputs besides reviews.
    """

    name: str
    schema: str
    order: Callable[[], list[Column]]
    compute: Callable[[DataFrame], DataFrame] | None = None
    needs: Literal["facts", "texts", "words", "histogram"] = "facts"


def _ascending(*columns: str) -> Callable[[], list[Column]]:
    return lambda: [asc(column) for column in columns]


def _top_words_for_band(band: str, frequencies: DataFrame) -> DataFrame:
    return top_n(
        frequencies.filter(col("band") == band).drop("band"),
        words.commonest_first(),
        words.WORD_LIST_LENGTH,
    )


_STANDARD_DEFINITIONS = (
    Report(
        "global_statistics",
        "mean_rating double, std_rating double, variance_rating double, min_rating double, max_rating double, "
        "total_reviews bigint, unique_products bigint, unique_reviewers bigint",
        _ascending("total_reviews"),
        statistics.global_statistics,
    ),
    Report(
        "rating_distribution",
        "overall double, count bigint, percentage double",
        _ascending("overall"),
        partial(statistics.rating_distribution, weight="count"),
        needs="histogram",
    ),
    Report(
        "yearly_activity",
        f"year int, {_COUNT_AND_MEAN_SCHEMA}",
        _ascending("year"),
        partial(activity.yearly_activity, weight="count"),
        needs="histogram",
    ),
    Report(
        "monthly_activity",
        f"month int, {_COUNT_AND_MEAN_SCHEMA}",
        _ascending("month"),
        partial(activity.monthly_activity, weight="count"),
        needs="histogram",
    ),
    Report(
        "top_reviewed_games",
        f"asin string, {_COUNT_AND_MEAN_SCHEMA}",
        rankings.most_reviewed_first,
        rankings.top_reviewed_games,
    ),
    Report(
        "top_rated_games",
        f"asin string, {_COUNT_AND_MEAN_SCHEMA}",
        rankings.best_rated_first,
        rankings.top_rated_games,
    ),
    Report(
        "worst_rated_games",
        f"asin string, {_COUNT_AND_MEAN_SCHEMA}",
        rankings.worst_rated_first,
        rankings.worst_rated_games,
    ),
    Report(
        "length_vs_rating",
        f"text_length_bin string, {_COUNT_AND_MEAN_SCHEMA}, avg_length double",
        _ascending("avg_rating", "text_length_bin"),
        lengths.length_vs_rating,
    ),
    Report(
        "positive_words_frequency",
        "word string, frequency bigint",
        words.commonest_first,
        partial(_top_words_for_band, "positive"),
        needs="words",
    ),
    Report(
        "negative_words_frequency",
        "word string, frequency bigint",
        words.commonest_first,
        partial(_top_words_for_band, "negative"),
        needs="words",
    ),
    Report(
        "rating_outliers",
        "asin string, overall double, game_avg_rating double, diff_from_avg double, reviewerID string",
        outliers.highest_outlier_first,
        outliers.rating_outliers,
    ),
    Report(
        "verified_statistics",
        f"verified boolean, {_COUNT_AND_MEAN_SCHEMA}, std_rating double",
        _ascending("verified"),
        partial(statistics.verified_statistics, weight="count"),
        needs="histogram",
    ),
    Report(
        "day_of_week_analysis",
        f"day_of_week int, {_COUNT_AND_MEAN_SCHEMA}",
        _ascending("day_of_week"),
        partial(activity.day_of_week_analysis, weight="count"),
        needs="histogram",
    ),
    Report(
        "helpful_votes_analysis",
        "asin string, overall double, vote_count int",
        votes.most_votes_first,
        votes.helpful_votes_analysis,
    ),
    Report(
        "top_reviewers",
        "reviewerID string, review_count bigint, avg_rating_given double",
        rankings.most_active_first,
        rankings.top_reviewers,
    ),
)

_OPTIONAL_DEFINITIONS = (
    Report(
        "rating_shape",
        "review_count bigint, median_rating double, skewness_rating double, kurtosis_rating double",
        _ascending("review_count"),
        statistics.rating_shape,
    ),
    Report(
        "length_rating_correlation",
        "review_count bigint, correlation double",
        _ascending("review_count"),
        lengths.length_rating_correlation,
    ),
    Report(
        "text_statistics",
        "text_count bigint, avg_review_length double, avg_word_count double",
        _ascending("text_count"),
        lengths.text_statistics,
        needs="texts",
    ),
    Report(
        "tfidf_words",
        "band string, rank int, word string, frequency bigint, text_count bigint, tfidf double",
        _ascending("band", "rank"),
        words.tfidf_words,
        needs="texts",
    ),
    Report(
        "platform_statistics",
        f"platform string, {_COUNT_AND_MEAN_SCHEMA}, q1 double, median double, q3 double",
        _ascending("platform"),
    ),
)

REPORTS = {
    report.name: report for report in _STANDARD_DEFINITIONS + _OPTIONAL_DEFINITIONS
}
STANDARD_REPORTS = tuple(report.name for report in _STANDARD_DEFINITIONS)


def get_report(name: str) -> Report:
    """Look up a report definition by name."""
    if name not in REPORTS:
        raise ValueError(
            f"there is no report {name!r}; the reports are {', '.join(REPORTS)}"
        )
    return REPORTS[name]
