"""Expressions for parsing helpful vote counts from free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    lit,
    nullif,
    regexp_extract,
    replace,
    translate,
    when,
)

MIN_HELPFUL_VOTES = 5


def vote_count(parse_thousands: bool = False) -> Column:
    """Parse the ``vote`` column as a 32-bit integer, returning null if invalid.

    Surrounding whitespace and a sign are allowed, and decimals are truncated: ``5.7`` becomes 5. Thousands separators,
    as in ``1,234``, are accepted only with ``parse_thousands``.
    """
    vote = replace("vote", lit(",")) if parse_thousands else col("vote")
    integer_part = regexp_extract(vote, r"\A\s*([+-]?[0-9]+)(?:\.[0-9]*)?\s*\z", 1)
    return nullif(integer_part, lit("")).try_cast("int")


def has_votes(min_votes: int = MIN_HELPFUL_VOTES) -> Column:
    """Check whether ``vote``, ignoring commas and spaces, is all digits (any length) and at least ``min_votes``."""
    digits = translate("vote", ", ", "")
    return when(
        digits.rlike(r"\A[0-9]+\z"), digits.try_cast("double") >= min_votes
    ).otherwise(False)
