"""Compare approximate aggregations with exact results."""

import pytest
from pyspark.sql.functions import col, concat, lit, translate, when

from starloom.operators import approximate
from starloom.queries import estimates
from starloom.queries.common import KEPT_REVIEWS_SQL
from starloom.queries.text import WORD_OCCURRENCES_SQL
from tests.helpers import connect, make_prepared_reviews, review, rows


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


def run_reference_sql(data_dir, sql):
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def test_distinct_counts(spark, large_dir):
    ((total, *estimated),) = rows(estimates.approx_global_statistics(spark, large_dir))
    ((exact_total, *exact),) = run_reference_sql(
        large_dir,
        f"""SELECT count(*), count(DISTINCT asin), count(DISTINCT reviewerID),
                   count(DISTINCT (asin, reviewerID)) FILTER (reviewerID IS NOT NULL) FROM {KEPT_REVIEWS_SQL}""",
    )
    assert total == exact_total and estimated == pytest.approx(exact, rel=0.02)


def test_distinct_counts_include_empty_ids_and_exclude_nulls(spark):
    reviews = make_prepared_reviews(
        spark,
        [
            review("", 5, ""),
            review("", 5, None),
            review("ab", 5, "c"),
            review("a", 5, "bc"),
        ],
    )
    assert rows(approximate.approx_global_statistics(reviews)) == [(4, 3, 3, 3)]
    assert rows(approximate.approx_global_statistics(reviews.limit(0))) == [
        (0, 0, 0, 0)
    ]


def test_reviewer_reach(spark, large_dir):
    exact = run_reference_sql(
        large_dir,
        f"""SELECT platform, year(review_date), count(*), count(DISTINCT reviewerID)
            FROM {KEPT_REVIEWS_SQL} JOIN product_catalog USING (asin)
            WHERE platform IS NOT NULL AND reviewerID IS NOT NULL AND review_date IS NOT NULL
            GROUP BY platform, ROLLUP (year(review_date))""",
    )
    actual = {
        (p, year): metrics
        for p, year, *metrics in rows(estimates.approx_reviewer_reach(spark, large_dir))
    }
    assert actual == {
        (p, year): [count, pytest.approx(reach, rel=0.04, abs=2)]
        for p, year, count, reach in exact
    }


def test_length_quantiles(spark, large_dir):
    sql = f"SELECT overall, list(length(reviewText)) FROM {KEPT_REVIEWS_SQL} WHERE reviewText IS NOT NULL GROUP BY 1"
    lengths = dict(run_reference_sql(large_dir, sql))
    actual = sorted(rows(estimates.approx_length_quantiles(spark, large_dir)))
    assert [row[:2] for row in actual] == [
        (rating, p) for rating in sorted(lengths) for p in approximate.LENGTH_PERCENTS
    ]
    assert actual == sorted(actual, key=lambda row: (row[0], row[3]))
    for rating, percentile, count, estimate in actual:
        assert count == len(lengths[rating]) and estimate in lengths[rating]
        assert (
            100 * sum(length < estimate for length in lengths[rating])
            <= (percentile + 0.5) * count
        )
        assert (
            100 * sum(length <= estimate for length in lengths[rating])
            >= (percentile - 0.5) * count
        )


def assert_frequent_words(actual, exact):
    estimated = {
        (band, word): (estimate, total) for band, word, estimate, total in actual
    }
    for band, word, frequency, total in exact:
        if (band, word) in estimated:
            assert frequency >= 0.001 * total
            assert estimated.pop((band, word)) == (
                pytest.approx(frequency, abs=0.0005 * total),
                total,
            )
        else:
            assert frequency < 0.002 * total
    assert not estimated


def test_frequent_words(spark, large_dir):
    sql = f"""SELECT band, word, count(*), sum(count(*)) OVER (PARTITION BY band)
              FROM {WORD_OCCURRENCES_SQL} WHERE band IS NOT NULL GROUP BY band, word"""
    assert_frequent_words(
        rows(estimates.approx_frequent_words(spark, large_dir)),
        run_reference_sql(large_dir, sql),
    )


def test_frequent_words_when_vocabulary_exceeds_sketch_capacity(spark):
    total, row_id = 400_000, col("id")
    unique_word = concat(
        lit("rare"), translate(row_id.cast("string"), "0123456789", "abcdefghij")
    )
    word = (
        when(row_id % 500 == 0, "borderline")
        .when(row_id % 1_250 == 1, "uncommon")
        .otherwise(unique_word)
    )
    reviews = spark.range(total).select(
        lit(5.0).alias("overall"), word.alias("reviewText")
    )
    exact = [
        ("positive", "borderline", 800, total),
        ("positive", "uncommon", 320, total),
    ]
    assert_frequent_words(rows(approximate.approx_frequent_words(reviews)), exact)
