"""Text column expressions and helpers for running Arrow UDFs on chunks of bounded size."""

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_count,
    translate,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CHUNK_SIZE = 2**21


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def iter_chunks(values: pa.Array, size: int = CHUNK_SIZE) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``size`` text bytes or list elements, without splitting any value."""
    sizes = (
        pc.list_value_length(values)
        if hasattr(values.type, "value_type")
        else pc.binary_length(values)
    )
    boundaries = (
        np.flatnonzero(np.diff(np.cumsum(sizes.fill_null(0).to_numpy()) // size)) + 1
    )
    for start, end in zip([0, *boundaries], [*boundaries, len(values)]):
        yield values[start:end]


def apply_in_chunks(
    function: Callable[[pa.Array], pa.Array], values: Column, result_type: str
) -> Column:
    """Apply an Arrow array-to-array function to a text or list column, one chunk at a time."""

    @arrow_udf(result_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(function, iter_chunks(batch))
            # Python workers are reused across tasks, and Arrow's memory pool would otherwise hold its peak allocation.
            pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so the optimizer does not duplicate it in every filter and projection that uses it.
    return apply.asNondeterministic()(values)


def valid_utf8_text(column: str) -> Column:
    """Like ``text_or_empty``, but safe to decode in Python: invalid UTF-8 bytes become replacement characters."""
    return make_valid_utf8(text_or_empty(column))


def to_list_array(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), values
    )
