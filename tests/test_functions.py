from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from starloom.functions import dates, text, votes
from starloom.operators.words import word_frequencies
from tests.helpers import NEW_YEAR_2018, assert_rows, make_df, rows


def assert_maps(spark, column_ddl, expression, expected):
    """Assert that ``expression`` maps each key of ``expected`` to its value. ``column_ddl`` defines the input column."""
    column_name = column_ddl.split()[0]
    input_df = make_df(spark, column_ddl, [{column_name: value} for value in expected])
    assert (
        dict(rows(input_df.select(column_name, expression.alias("result")))) == expected
    )


def test_vote_count_parses_leniently(spark):
    valid_cases = {
        "12": 12,
        " 7 ": 7,
        "\x0b8\n": 8,
        "+6": 6,
        "-3": -3,
        "5.": 5,
        "5.7": 5,
        "007": 7,
    }
    valid_cases["2147483647"] = 2**31 - 1
    invalid_cases = dict.fromkeys(
        [
            None,
            "",
            "n/a",
            "1,234",
            "1e2",
            "1_000",
            ".5",
            "2147483648",
            "\xa07",
            "７",
            "7\u2028",
            "1 2",
        ]
    )
    assert_maps(spark, "vote string", votes.vote_count(), valid_cases | invalid_cases)


def test_has_votes_accepts_arbitrarily_large_counts(spark):
    accepted_cases = dict.fromkeys(["5", " 7 ", "1,234", "3000000000", "9" * 400], True)
    rejected_cases = dict.fromkeys([None, "", "4", "+6", "5.7", "8\n"], False)
    assert_maps(
        spark, "vote string", votes.has_votes(), accepted_cases | rejected_cases
    )


WORDS = {
    "well-made GAME": ["wellmade", "game"],
    "dañado niño": ["daado"],
    "good\x0bgame\tplay\r\nmore": ["good", "game", "play", "more"],
    "good\xa0game": ["goodgame"],
    "\u212aids": ["kids"],
    "  a ps4 ": [],
    "": [],
}


def test_words(spark):
    assert_maps(spark, "text string", text.words("text"), WORDS | {None: None})


def test_word_frequencies_match_tokenizer_output(spark):
    texts_df = make_df(
        spark,
        "id string, reviewText string",
        [{"id": value, "reviewText": value} for value in WORDS] * 2,
    )
    assert_rows(
        word_frequencies(texts_df, "id"),
        [(value, word, 2) for value, tokens in WORDS.items() for word in tokens],
    )


def test_word_count(spark):
    assert_maps(
        spark,
        "text string",
        text.word_count("text"),
        {"": 0, " \t": 0, "a\x0bb c": 3, "a\xa0b": 1, "?!": 1},
    )


def test_length_buckets(spark):
    expected = dict(zip([49, 199, 499, 10**6], text.LENGTH_LABELS)) | dict(
        zip([0, 50, 200, 500], text.LENGTH_LABELS)
    )
    assert_maps(spark, "length int", text.length_bucket(col("length")), expected)
    with pytest.raises(ValueError, match="labels"):
        text.length_bucket(col("length"), edges=(10,))


def test_dates_are_utc_and_null_when_out_of_range(spark):
    expected = {
        NEW_YEAR_2018: date(2018, 1, 1),
        NEW_YEAR_2018 - 1: date(2017, 12, 31),
        0: date(1970, 1, 1),
        -1: date(1969, 12, 31),
        2**63 - 1: None,
        None: None,
    }
    assert_maps(spark, "unixReviewTime bigint", dates.utc_date(), expected)
    assert_maps(
        spark,
        "unixReviewTime bigint",
        dates.utc_timestamp(),
        {0: datetime(1970, 1, 1), -(2**63): None},
    )


def test_epoch_seconds_ignores_dst_gap_in_session_time_zone(spark):
    expected = {datetime(2018, 3, 11, 2, 30, 0, 1): Decimal("1520735400.000001")}
    assert_maps(spark, "at timestamp_ntz", dates.epoch_seconds("at"), expected)
