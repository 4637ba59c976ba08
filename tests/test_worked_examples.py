"""Test the built-in queries on small synthetic datasets with ties and boundary cases. All expected values are hand-computed."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from math import log, sqrt

import pytest

from starloom import schemas
from starloom.queries.index import all_queries
from tests.helpers import (
    SECONDS_PER_DAY,
    NEW_YEAR_2018,
    assert_rows,
    delivery,
    make_df,
    make_response,
    review,
    rows,
)

EXAMPLES = {}
URL = "https://shop.example/dp/"


def example(name, expected, **tables):
    EXAMPLES[name] = (tables, expected)


def stars(asin, *ratings, **fields):
    return [review(asin, rating, **fields) for rating in ratings]


def make_reviews_on_day(day_offset, asin, *ratings, **fields):
    return stars(
        asin,
        *ratings,
        unixReviewTime=NEW_YEAR_2018 + day_offset * SECONDS_PER_DAY,
        **fields,
    )


def texts(*rating_text_pairs):
    return [
        review(overall=rating, reviewText=text) for rating, text in rating_text_pairs
    ]


def name(asin, product_name, status="success"):
    return {
        "asin": asin,
        "product_name": product_name,
        "url": URL + asin,
        "status": status,
    }


def listed(asin, title, platform):
    return {"asin": asin, "title": title, "platform": platform}


def make_body_with_title(title):
    return json.dumps({"result": {"detail": {"title": title}}})


example(
    "tfidf_words",
    reviews=texts(
        (5, "Good GOOD plot"),
        (4, "good game"),
        (5, "ok"),
        (5, None),
        (3, "good"),
        (2, "game, dull"),
    ),
    expected=[
        ("positive", 1, "good", 3, 2, 3 * log(4 / 3)),
        ("positive", 2, "game", 1, 1, log(2)),
        ("positive", 3, "plot", 1, 1, log(2)),
        ("negative", 1, "dull", 1, 1, 0.0),
        ("negative", 2, "game", 1, 1, 0.0),
    ],
)
example(
    "zscore_outliers",
    # B's 5-star rating is exactly two standard deviations from its mean.
    reviews=stars("A", 5, 5, 5, 5, 5, 1)
    + stars("B", 5, 2, 2, 3, 3, 3, 3)
    + stars("C", 4, 4)
    + stars("D", 1),
    expected=[("A", None, 1.0, 13 / 3, sqrt(8 / 3), -10 / 3 / sqrt(8 / 3))],
)
example(
    "rating_shape",
    reviews=stars("A", 1, 4, 5, 5, None),
    expected=[(4, 4.5, -4.21875 / 2.6875**1.5, 15.51953125 / 2.6875**2 - 3)],
)
example(
    "text_statistics",
    reviews=texts((5, "a\xa0b c"), (1, "😀\x0bx "), (3, ""), (3, None)),
    expected=[(3, 3.0, 4 / 3)],
)
example(
    "length_rating_correlation",
    reviews=texts((1, ""), (5, "😀"), (3, " a"), (1, None)),
    expected=[(3, 0.5)],
)
example(
    "monthly_rating_trend",
    reviews=stars("A", 1, unixReviewTime=NEW_YEAR_2018 - 1)
    + make_reviews_on_day(0, "A", 5, 3)
    + make_reviews_on_day(364, "B", 4),
    expected=[
        (date(2017, 12, 1), 1, 1.0, 1, 1.0, None),
        (date(2018, 1, 1), 2, 4.0, 3, 3.0, None),
        *((date(2018, month, 1), 0, None, 3, 3.0, None) for month in range(2, 12)),
        (date(2018, 12, 1), 1, 4.0, 3, 4.0, 1),
    ],
)
example(
    "product_rating_history",
    reviews=make_reviews_on_day(0, "A", 1)
    + make_reviews_on_day(89, "A", 3, 5)
    + make_reviews_on_day(90, "A", 4)
    + stars("A", 1),
    expected=[
        ("A", date(2018, 1, 1), 1, 1, 1.0, 1.0),
        ("A", date(2018, 3, 31), 2, 3, 3.0, 3.0),
        ("A", date(2018, 4, 1), 1, 4, 3.25, 4.0),
    ],
)
example(
    "review_bursts",
    reviews=[
        *make_reviews_on_day(0, "A", *[5] * 30)
        + make_reviews_on_day(30, "A", 1, 1, 1, verified=False)
        + make_reviews_on_day(30, "A", 1, 2),
        *make_reviews_on_day(0, "B", *[4] * 31)
        + make_reviews_on_day(30, "B", *[1] * 5)
        + make_reviews_on_day(61, "B", *[2] * 5)
        + make_reviews_on_day(0, "C", *[1] * 4),
    ],
    expected=[
        ("A", date(2018, 1, 1), 30, 5.0, 0, 0, None),
        ("A", date(2018, 1, 31), 5, 1.2, 3, 30, 5.0),
        ("B", date(2018, 1, 1), 31, 4.0, 0, 0, None),
        ("B", date(2018, 3, 3), 5, 2.0, 0, 0, None),
    ],
)
example(
    "weighted_product_ranking",
    reviews=stars("A", 5, 5)
    + stars("B", 1, 1)
    + stars("c", 3)
    + stars("d", 3, 3)
    + stars("E", 3),
    expected=[
        ("A", 2, 5.0, 40 / 12, 1),
        ("d", 2, 3.0, 3.0, 2),
        ("E", 1, 3.0, 3.0, 3),
        ("c", 1, 3.0, 3.0, 4),
        ("B", 2, 1.0, 32 / 12, 5),
    ],
)
example(
    "top_games_per_year",
    reviews=make_reviews_on_day(0, "z", 2, *[1] * 39)
    + make_reviews_on_day(-1, "z", 4)
    + [make_reviews_on_day(9, asin, 5)[0] for asin in "abcdefghij"],
    expected=[
        (2017, 1, "z", 1, 4.0, 1.0),
        (2018, 1, "z", 40, 1.03, 0.8),
        *((2018, rank, asin, 1, 5.0, 0.02) for rank, asin in enumerate("abcdefghi", 2)),
    ],
)
example(
    "ranking_movement",
    reviews=stars("A", 5) * 10
    + stars("B", 4) * 10
    + stars("C", 3) * 10
    + stars("D", 1) * 9
    + stars("E", 5) * 8,
    review_feed=[
        *(delivery(event_id, "B", 1) for event_id in range(6)),
        delivery(6, "D", 1),
        *[delivery(7, "E", 5)] * 2,
    ],
    expected=[
        ("A", 1, 1, "same"),
        ("B", 2, 3, "down"),
        ("C", 3, 2, "up"),
        ("D", None, 4, "entered"),
    ],
)
example(
    "word_polarity",
    reviews=texts(
        (4, "good " * 9 + "rare rare"), (2, "GOOD " + "poor " * 9), (3, "poor")
    ),
    expected=[("good", 9, 1, (10 / 14) / (2 / 13))],
)
example(
    "phrase_frequency",
    reviews=texts(
        (1, "Not good. It is NOT good"),
        (5, "great"),
        (5, "game"),
        (4, "very - very very"),
        (3, "not good"),
    ),
    expected=[
        ("negative", 1, "not good", 2),
        ("negative", 2, "good it", 1),
        ("positive", 1, "very very", 2),
    ],
)
example(
    "product_keywords",
    reviews=[
        review("A", 3, reviewText="game zeta zeta echo beta alfa delta"),
        *(
            review(asin, reviewText=text)
            for asin, text in (("B", "game"), ("C", "a"), ("D", None))
        ),
    ],
    expected=[
        ("A", 1, "zeta", 2, 1, 2 * log(2)),
        *(
            ("A", rank, word, 1, 1, log(2))
            for rank, word in enumerate(("alfa", "beta", "delta", "echo"), 2)
        ),
        ("B", 1, "game", 1, 2, log(4 / 3)),
    ],
)
example(
    "outliers_per_product",
    reviews=stars("A", 1, 5)
    + stars("B", 5, 5, 5, 5, 1, verified=False)
    + stars("B", 1)
    + stars("C", 1, 1, 1, 5),
    expected=[("B", 6, 11 / 3, 0, 2, 1), ("C", 4, 2.0, 1, 0, 0)],
)
example(
    "most_helpful_per_product",
    reviews=[
        review("A", 5, "older", vote="1234", unixReviewTime=1),
        review("A", 4, "winner", vote="1,234", unixReviewTime=2, summary="Best"),
        review("A", 4, None, vote="1234", unixReviewTime=2),
        review("A", 5, "undated", vote="1234"),
        *(
            review("A", rating, vote=vote)
            for rating, vote in ((2, " 5.7"), (1, "1e2"), (1, "3000000000"), (3, "99"))
        ),
        review("B", 5, vote="4"),
    ],
    expected=[
        ("A", "positive", 1_234, "winner", 4.0, 2, "Best"),
        ("A", "negative", 5, None, 2.0, None, None),
    ],
)
example(
    "helpfulness_by_rating",
    reviews=[
        review(helpful=vote_counts)
        for vote_counts in ([1, 4], [2, 2], [3, 2], [0, 0], [1], [None, 1], None)
    ]
    + stars("A", 1),
    expected=[(5.0, 7, 2, 3, 6, 0.5), (1.0, 1, 0, 0, 0, None)],
)
PARTIALLY_NAMED_TABLES = {
    "reviews": [review(asin) for asin in "AABCa"],
    "product_names": [
        name("A", "Real"),
        name("B", "N/A - x"),
        name("C", "N/A - y", "no_details"),
        name("Z", "Unread"),
    ],
}
example(
    "name_coverage",
    expected=[
        ("success", 2, 1, 3, 0.6),
        ("no_details", 1, 1, 1, 0.2),
        ("missing", 1, 0, 1, 0.2),
    ],
    **PARTIALLY_NAMED_TABLES,
)
example("missing_product_names", expected=[("a", 1)], **PARTIALLY_NAMED_TABLES)
example(
    "review_quality_profile",
    reviews=[
        *make_reviews_on_day(
            364, "B000000001", 5, reviewer="u", reviewText="", verified=True, vote="12"
        ),
        *make_reviews_on_day(365, "b000000001", 4.5, reviewer="u", vote="1,234"),
        *stars(None, None, None, None),
    ],
    product_catalog=[listed("B000000001", None, None)],
    expected=[
        *(
            (f"null_{column}", 3, 5)
            for column in ("asin", "overall", "reviewer", "time")
        ),
        *((f"null_{column}", 4, 5) for column in ("text", "verified")),
        *(
            (check, 1, 5)
            for check in (
                "bad_asin",
                "bad_rating",
                "bad_time",
                "bad_vote",
                "unknown_product",
            )
        ),
        ("repeated_row", 2, 5),
    ],
)
example(
    "top_rated_per_platform",
    # A and B both round to 4.09, so B wins the tie on review count despite its lower unrounded mean.
    reviews=[
        *stars("A", 5, *[4] * 10) + stars("B", 5, 5, *[4] * 21) + stars("C", 5) * 9,
        *stars("D", 1) * 10 + stars("E", 5) * 10,
    ],
    product_catalog=[
        *(listed(asin, asin * 2, "PC") for asin in "ABC"),
        listed("D", None, ""),
        listed("E", "EE", None),
    ],
    expected=[
        ("PC", 1, "B", "BB", 23, 4.09),
        ("PC", 2, "A", "AA", 11, 4.09),
        ("", 1, "D", None, 10, 1.0),
    ],
)
example(
    "rating_cube",
    reviews=make_reviews_on_day(0, "A", 5, 3, reviewer="u", verified=True)
    + stars("B", 1, verified=True),
    product_catalog=[listed("A", None, "PC")],
    expected=[
        ("all", None, None, None, 3, 1, 3.0),
        ("verified", None, None, True, 3, 1, 3.0),
        *(
            (grouping_set + suffix, *group_keys, verified, *metrics)
            for grouping_set, known_keys in (
                ("year", (2018, None)),
                ("platform", (None, "PC")),
                ("year,platform", (2018, "PC")),
            )
            for suffix, verified in (("", None), (",verified", True))
            for group_keys, metrics in (
                (known_keys, (2, 1, 4.0)),
                ((None, None), (1, 0, 1.0)),
            )
        ),
    ],
)
example(
    "product_scorecard",
    reviews=[
        *make_reviews_on_day(0, "A", 4, 3, reviewer="u", verified=True)
        + make_reviews_on_day(31, "A", 2),
        *stars("B", 5) + stars("C", 1),
    ],
    product_names=[name("A", "Cached"), name("B", "N/A - x")],
    product_catalog=[listed("A", "Listed A", "PC"), listed("B", "Listed B", None)],
    expected=[
        (
            "A",
            "Cached",
            "PC",
            3,
            1,
            3.0,
            1.0,
            1,
            1,
            2,
            date(2018, 1, 1),
            date(2018, 2, 1),
        ),
        ("B", "Listed B", None, 1, 0, 5.0, None, 1, 0, 0, None, None),
        ("C", None, None, 1, 0, 1.0, None, 0, 1, 0, None, None),
    ],
)
example(
    "verified_rating_gap",
    reviews=[
        *stars("A", 4, verified=True) * 8
        + stars("A", 1, 2, verified=False)
        + stars("C", 5, verified=True) * 10,
        *stars("B", 4, verified=True) * 8
        + stars("B", 1, verified=False)
        + stars("B", 1),
    ],
    expected=[("A", 8, 4.0, 2, 1.5, -2.5)],
)
example(
    "repeated_review_impact",
    reviews=make_reviews_on_day(0, "A", 1, 2, reviewer="u")
    + stars("A", 5, reviewer="u")
    + stars("A", 5, 5)
    + stars("B", 3, 3),
    expected=[("A", 5, 3.6, 3, 4.0)],
)
example(
    "reviewer_profiles",
    # A 1-star rating is exactly two stars from A's mean and three from B's.
    reviews=[
        *make_reviews_on_day(0, "A", 1, reviewer="u", verified=True)
        + stars("A", 5, reviewer="v"),
        *make_reviews_on_day(1, "B", 1, reviewer="u")
        + stars("B", 5, reviewer="u")
        + stars("B", 5, 5),
    ],
    expected=[
        ("u", 3, 2, 1, 7 / 3, 11 / 3, 1, date(2018, 1, 1), date(2018, 1, 2)),
        ("v", 1, 1, 0, 5.0, 3.0, 0, None, None),
    ],
)
example(
    "reviewer_cohorts",
    reviews=[
        *make_reviews_on_day(-1, "A", 5, reviewer="u")
        + make_reviews_on_day(-1, "A", 2, reviewer="v")
        + make_reviews_on_day(0, "B", 1, 2, reviewer="u"),
        *make_reviews_on_day(0, "A", 4, reviewer="w")
        + stars("A", 1, reviewer="w")
        + make_reviews_on_day(0, "A", 1),
    ],
    expected=[
        (2017, 2017, 2, 2, 3.5, 1.0),
        (2017, 2018, 1, 2, 1.5, 0.5),
        (2018, 2018, 1, 1, 4.0, 1.0),
    ],
)
example(
    "screen_reviews_job",
    # Reviewers u and v are linked through A, B and C. On D, u's review matches only that of w, who is not linked to u.
    reviews=[
        *(
            make_reviews_on_day(0, asin, 1, reviewer=reviewer_id, verified=False)[0]
            for asin in "ABC"
            for reviewer_id in "uv"
        ),
        *(
            make_reviews_on_day(0, "D", 4, reviewer=reviewer_id)[0]
            for reviewer_id in "uw"
        ),
        *make_reviews_on_day(0, "A", 1, 1, verified=False)
        + make_reviews_on_day(0, "A", 5)
        + stars("A", 5) * 9
        + stars("D", 4) * 8,
    ],
    expected=[
        ("A", 14, 54 / 14, 2, 2, 5.0, 2, 1),
        *((asin, 2, 1.0, 2, 0, None, None, None) for asin in "BC"),
        ("D", 10, 4.0, 0, 0, 4.0, 1, 2),
    ],
)
example(
    "publish_product_scores",
    reviews=stars("007", 5, 5) + stars("", 1),
    review_feed=[delivery(1, "007", 2), delivery(1, "007", 2), delivery(2, ' "x" ', 3)],
    expected=[
        *(
            (run_id, *scores)
            for run_id in (1, 2)
            for scores in (("007", 5.0, 2), ("", 1.0, 1))
        ),
        *(
            (3, *scores)
            for scores in (("007", 4.0, 3), ("", 1.0, 1), (' "x" ', 3.0, 1))
        ),
    ],
)
example(
    "stream_product_scores",
    review_feed=[
        delivery(*event)
        for event in ((1, "A", 1), (2, "A", 3), (3, "B", 2), (4, "A", 5), (1, "A", 1))
    ],
    expected=[("A", 3, 3.0, 2.0), ("B", 1, 2.0, None)],
)
example(
    "stream_current_ratings",
    review_feed=[
        delivery(1, "A", 1, "u", unixReviewTime=10),
        delivery(7, "A", 2, "v", unixReviewTime=10),
        delivery(2, "A", 5, "u", hours=1, unixReviewTime=10),
        delivery(3, "A", 4, "v", unixReviewTime=10),
        delivery(4, "A", 1, "u", hours=2, unixReviewTime=9),
        delivery(5, "A", 1, "u", hours=3),
        delivery(6, "A", 1),
    ],
    expected=[("A", 2, 3.5, 1)],
)
example(
    "stream_rating_alerts",
    reviews=stars("A", 3) + stars("B", 3, 3, 4),
    review_feed=[
        delivery(1, "B", 1),
        delivery(2, "A", 1),
        delivery(3, "C", 1),
        delivery(1, "B", 1),
    ],
    expected=[(1, "B", None, 1.0, 10 / 3, -2.33)],
)
example(
    "stream_product_names",
    product_responses=[
        make_response(2, "A", make_body_with_title("Winner")),
        make_response(5, "B", http_status=404, hours=1),
        make_response(1, "A", make_body_with_title("Loser")),
        make_response(3, "A", http_status=500, hours=1),
        make_response(6, "B", http_status=500),
    ],
    expected=[
        ("A", "Winner", URL + "A", "success", 2),
        ("B", "N/A - Error 404", URL + "B", "http_error_404", 5),
    ],
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected examples concurrently, since query planning dominates runtime on such small inputs."""
    data_dir = tmp_path_factory.mktemp("examples")
    queries = all_queries()

    def run_query(query):
        for table, records in EXAMPLES[query][0].items():
            make_df(spark, schemas.TABLES[table], records).coalesce(1).write.parquet(
                f"{data_dir}/{query}/{table}.parquet"
            )
        return rows(queries[query](spark, f"{data_dir}/{query}"))

    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.function is test_example
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {query: pool.submit(run_query, query) for query in selected_queries}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", EXAMPLES)
def test_example(results, query):
    assert_rows(results[query].result(), EXAMPLES[query][1])
