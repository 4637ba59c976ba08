"""Tokenization and length metrics for review text."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    get,
    greatest,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
)

MIN_WORD_LENGTH = 4

# Length buckets used in published reports. The edges are the inclusive lower bounds of the second to fourth buckets.
LENGTH_EDGES = (50, 200, 500)
LENGTH_LABELS = ("Muy corta (<50)", "Corta (50-200)", "Media (200-500)", "Larga (>500)")


def words(text: Column | str, min_length: int = MIN_WORD_LENGTH) -> Column:
    """Tokenize text into an ordered array of words with at least ``min_length`` letters.

    The text is lowercased and everything except a-z and ASCII whitespace is removed, so ``well-made`` becomes
    ``wellmade``. No stop word removal or stemming is applied.
    """
    normalized = regexp_replace(lower(text), r"[^a-z\s]+", "")
    return regexp_extract_all(normalized, lit(f"[a-z]{{{max(min_length, 1)},}}"), 0)


def word_bigrams(words_col: str) -> Column:
    """Return the bigrams of a word array as structs with ``first`` and ``second`` fields."""
    length = greatest(size(words_col) - 1, lit(0))
    return arrays_zip(
        F.slice(words_col, 1, length).alias("first"),
        F.slice(words_col, 2, length).alias("second"),
    )


def word_count(text: Column | str) -> Column:
    """Count the tokens separated by ASCII whitespace."""
    return regexp_count(text, lit(r"\S+"))


def length_bucket(
    length: Column,
    edges: Sequence[int] = LENGTH_EDGES,
    labels: Sequence[str] = LENGTH_LABELS,
) -> Column:
    """Return the bucket label for a length. Edges are inclusive lower bounds."""
    if len(labels) != len(edges) + 1:
        raise ValueError(
            f"{len(edges)} edges make {len(edges) + 1} classes, but there are {len(labels)} labels"
        )
    bucket_index = sum(((length >= edge).cast("int") for edge in edges), lit(0))
    return get(array(*map(lit, labels)), bucket_index)
