import re

import pytest

from starloom.operators import words
from starloom.plans import skew
from starloom.queries import text
from tests.helpers import (
    assert_matches_sql,
    final_plan,
    review,
    rows_shuffled_and_written,
)
from tests.odd_tables import make_edge_case_records, write_tables


@pytest.fixture(autouse=True)
def no_broadcast_by_size(set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")


def test_word_counts_are_shuffled_once_and_partitions_scale_with_volume(
    spark, set_conf
):
    set_conf("spark.sql.shuffle.partitions", "2")
    num_products = 22_000
    vocabulary = [
        f"word{first}{second}" for first in "abcde" for second in "abcdefghij"
    ]
    reviews = spark.range(num_products).selectExpr(
        "string(id) AS asin", f"'{' '.join(vocabulary)}' AS reviewText"
    )
    plans = []
    rows_moved = rows_shuffled_and_written(
        spark, lambda: plans.append(final_plan(words.product_keywords(reviews, 1)))
    )
    assert re.search(r"hashpartitioning\(asin#.*, 3\)", plans[0])
    # Each product's word counts are written once and shuffled once.
    assert rows_moved < 2.2 * num_products * len(vocabulary)


def test_keywords_match_sql_with_hot_keys_rare_words_and_edge_cases(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 1_000)
    monkeypatch.setattr(words, "MAX_BROADCAST_ROWS", 3)
    # These reviews are synthetic test data.
    records = [
        *make_edge_case_records()["reviews"],
        *[review("COPIES", reviewText="same words again")] * 100,
        *(
            review("BUSY", reviewText=f"great sequel part{'i' * (n % 30)}")
            for n in range(200)
        ),
        *[review("BUSY WITHOUT TEXTS"), review("BUSY WITHOUT WORDS", reviewText="")]
        * 50,
        *[review(None, reviewText="nobody counts these")] * 50,
        review("", reviewText="sequel unheard"),
    ]
    tables = write_tables(spark, tmp_path, {"reviews": records})
    assert_matches_sql(
        text.product_keywords(spark, tables), text.PRODUCT_KEYWORDS_SQL, tables
    )
