"""Check the standard reports against hand-calculated results on a small dataset."""

import math
from datetime import date

import pytest

from starloom.jobs.report_run import run_full_analysis
from starloom.operators import (
    activity,
    lengths,
    outliers,
    platforms,
    rankings,
    statistics,
    votes,
    words,
)
from starloom.reports import STANDARD_REPORTS
from starloom.sources.report_store import ReportStore
from tests.helpers import (
    SECONDS_PER_DAY,
    assert_rows,
    make_prepared_reviews,
    review,
    rows,
)

# Synthetic data. Timestamps are midnight UTC on Sunday 2017-01-01, Sunday 2017-12-31 and Monday 2018-01-01.
LINES = """\
{"asin":"B1","reviewerID":"u1","overall":5.0,"unixReviewTime":1514678400,"verified":true,"vote":"12",\
"reviewText":"Great game, GREAT story!"}
{"asin":"B1","reviewerID":"u2","overall":5.0,"unixReviewTime":1514764800,"verified":true,"vote":"1,234",\
"reviewText":"Don't miss: well-made PS4 game"}
{"asin":"B1","reviewerID":"u3","overall":5.0,"unixReviewTime":1483228800,"verified":true,"vote":"5","reviewText":""}
{"asin":"B1","reviewerID":"u1","overall":1.0,"unixReviewTime":1514764800,"verified":false,"vote":"4",\
"reviewText":"Broken.disc niño awful"}
{"asin":"0700000001","reviewerID":"u2","overall":1.0,"verified":false,"reviewText":"awful"}
{"asin":"0700000001","overall":5.0,"unixReviewTime":1514764800,"vote":"5.7"}
{"asin":"B2","reviewerID":"u1","overall":3.0,"unixReviewTime":1514678400,"verified":true,"vote":"abc",\
"reviewText":"average game"}
{"reviewerID":"u4","overall":5.0,"reviewText":"dropped"}
{"asin":"B3","reviewerID":"u5","reviewText":"dropped"}
"""

EXPECTED = {
    "global_statistics": [(3.5714, 1.9024, 3.619, 1.0, 5.0, 7, 3, 3)],
    "rating_distribution": [(1.0, 2, 28.57), (3.0, 1, 14.29), (5.0, 4, 57.14)],
    "yearly_activity": [(2017, 3, 4.33), (2018, 3, 3.67)],
    "monthly_activity": [(1, 4, 4.0), (12, 2, 4.0)],
    "top_reviewed_games": [("B1", 4, 4.0), ("0700000001", 2, 3.0), ("B2", 1, 3.0)],
    "top_rated_games": [],
    "worst_rated_games": [],
    "length_vs_rating": [("Muy corta (<50)", 6, 3.33, 16.0)],
    "positive_words_frequency": [
        ("game", 2),
        ("great", 2),
        ("dont", 1),
        ("miss", 1),
        ("story", 1),
        ("wellmade", 1),
    ],
    "negative_words_frequency": [("awful", 2), ("brokendisc", 1)],
    "rating_outliers": [("B1", 1.0, 4.0, -3.0, "u1")],
    "verified_statistics": [
        (None, 1, 5.0, None),
        (False, 2, 1.0, 0.0),
        (True, 4, 4.5, 1.0),
    ],
    "day_of_week_analysis": [(None, 1, 1.0), (1, 3, 4.33), (2, 3, 3.67)],
    "helpful_votes_analysis": [("B1", 5.0, 12), ("0700000001", 5.0, 5), ("B1", 5.0, 5)],
    "top_reviewers": [("u1", 3, 3.0), ("u2", 2, 3.0), ("u3", 1, 5.0), (None, 1, 5.0)],
}


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("by-hand")
    (base_dir / "reviews.json").write_text(LINES, encoding="utf-8")
    summary = run_full_analysis(
        spark, str(base_dir / "reviews.json"), str(base_dir / "reports")
    )
    assert (summary.written, summary.review_count) == (STANDARD_REPORTS, 7)
    return ReportStore(spark, str(base_dir / "reports"))


@pytest.mark.parametrize("name", STANDARD_REPORTS)
def test_stored_report_matches_expected_rows(store, name):
    assert rows(store.read(name)) == EXPECTED[name]


def make_rated_reviews(asin, **counts):
    rating_by_name = {"one": 1, "three": 3, "four": 4, "five": 5}
    return [
        review(asin, rating_by_name[name])
        for name, count in counts.items()
        for _ in range(count)
    ]


def test_mean_rating_rounds_half_away_from_zero(spark):
    reviews_df = make_prepared_reviews(
        spark, make_rated_reviews("P", one=39) + [review("P", 2)]
    )
    assert rows(rankings.top_reviewed_games(reviews_df)) == [("P", 40, 1.03)]


def test_rankings_sort_by_rounded_mean_and_require_ten_reviews(spark):
    reviews_df = make_prepared_reviews(
        spark,
        make_rated_reviews("4.504", five=63, four=62)
        + make_rated_reviews("4.496", five=124, four=126)
        + make_rated_reviews("nine", five=9)
        + make_rated_reviews("ten", one=10),
    )
    assert [row[0] for row in rows(rankings.top_rated_games(reviews_df))] == [
        "4.496",
        "4.504",
        "ten",
    ]
    assert [row[0] for row in rows(rankings.worst_rated_games(reviews_df))] == [
        "ten",
        "4.496",
        "4.504",
    ]
    assert [row[0] for row in rows(rankings.product_scores(reviews_df))] == [
        "nine",
        "4.504",
        "4.496",
        "ten",
    ]
    assert rows(rankings.top_rated_games(reviews_df, min_reviews=9, limit=1)) == [
        ("nine", 9, 5.0)
    ]


def test_deviation_that_rounds_to_threshold_is_not_an_outlier(spark):
    reviews_df = make_prepared_reviews(
        spark, make_rated_reviews("P", three=497, one=2, five=1)
    )
    assert rows(outliers.rating_outliers(reviews_df)) == []
    assert len(rows(outliers.rating_outliers(reviews_df, threshold=1.99))) == 3


def test_negative_outliers_rank_first_only_when_sorted_by_magnitude(spark):
    reviews_df = make_prepared_reviews(
        spark,
        make_rated_reviews("liked", five=9, one=1)
        + make_rated_reviews("disliked", one=3, five=1),
    )
    assert rows(outliers.rating_outliers(reviews_df, limit=1)) == [
        ("disliked", 5.0, 2.0, 3.0, None)
    ]
    assert rows(outliers.rating_outliers(reviews_df, limit=1, by_magnitude=True)) == [
        ("liked", 1.0, 4.6, -3.6, None)
    ]


def test_outlier_limit_returns_prefix_of_full_result(spark):
    high_reviews = [
        review(asin, rating, reviewer)
        for asin in "AB"
        for rating, reviewer in ((5, "z"), (5.001, "a"), (5, None))
    ]
    reviews_df = make_prepared_reviews(
        spark,
        high_reviews
        + make_rated_reviews("A", one=20)
        + make_rated_reviews("B", one=20),
    )
    all_outliers = rows(outliers.rating_outliers(reviews_df))
    assert [(row[0], row[4]) for row in all_outliers] == [
        (asin, reviewer) for asin in "AB" for reviewer in ("a", "z", None)
    ]
    for limit in (0, 1, 4):
        assert (
            rows(outliers.rating_outliers(reviews_df, limit=limit))
            == all_outliers[:limit]
        )


def test_votes_with_thousands_separators_are_parsed_only_when_enabled(spark):
    reviews_df = make_prepared_reviews(spark, [review(vote="1,234"), review(vote="7")])
    assert [row[2] for row in rows(votes.helpful_votes_analysis(reviews_df))] == [7]
    assert [
        row[2]
        for row in rows(votes.helpful_votes_analysis(reviews_df, parse_thousands=True))
    ] == [1234, 7]


def test_word_frequencies_respect_custom_thresholds(spark):
    reviews_df = make_prepared_reviews(
        spark,
        [
            review(overall=3, reviewText="so so\tfun"),
            review(overall=5, reviewText="FUN!"),
        ],
    )
    assert rows(
        words.positive_words_frequency(reviews_df, min_rating=3, min_length=3)
    ) == [("fun", 2)]
    assert rows(
        words.negative_words_frequency(reviews_df, max_rating=3, min_length=2, limit=1)
    ) == [("so", 2)]


def test_statistics_handle_zero_variance_ratings(spark):
    reviews_df = make_prepared_reviews(
        spark, [review(overall=4.1, reviewText="x" * length) for length in range(7)]
    )
    assert rows(statistics.global_statistics(reviews_df)) == [
        (4.1, 0.0, 0.0, 4.1, 4.1, 7, 1, 0)
    ]
    assert rows(statistics.rating_shape(reviews_df)) == [(7, 4.1, None, None)]
    assert rows(lengths.length_rating_correlation(reviews_df)) == [(7, None)]
    assert rows(outliers.zscore_outliers(reviews_df)) == []


def test_rating_shift_date_is_first_day_of_new_segment(spark):
    shifted_reviews = [
        review("patched", 5 if day < 20 else 2, unixReviewTime=day * SECONDS_PER_DAY)
        for day in range(35)
    ]
    stable_reviews = [
        review("steady", 1 + day % 5, unixReviewTime=day * SECONDS_PER_DAY)
        for day in range(35)
    ]
    shifts_df = activity.detect_rating_shifts(
        make_prepared_reviews(spark, shifted_reviews + stable_reviews)
    )
    # 35 ratings in two constant segments give z = sqrt(34); 16 split points have at least ten ratings on each side.
    p_value = 16 * 2 * math.exp(-17) / math.sqrt(2 * math.pi * 34)
    assert_rows(
        shifts_df,
        [
            (
                "patched",
                date(1970, 1, 21),
                20,
                5.0,
                15,
                2.0,
                -3.0,
                -math.sqrt(34),
                p_value,
            )
        ],
    )


def test_quartiles_interpolate_between_adjacent_values(spark):
    reviews_df = make_prepared_reviews(
        spark,
        [review(overall=rating, summary="PC") for rating in (1, 2, 5, 5)]
        + [review("other", 3)],
    )
    assert_rows(statistics.rating_quartiles(reviews_df), [(5, 2.0, 3.0, 5.0)])
    assert_rows(
        platforms.platform_statistics(reviews_df, platform="summary"),
        [("PC", 4, 3.25, 1.75, 3.5, 5.0)],
    )
