"""Exact deduplication by progressive refinement: length, then prefix hash, then full hash. Uses no Python UDFs."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    octet_length,
    sha2,
    substring,
    xxhash64,
)

from starloom.llm.selection import (
    build_key_bitmap,
    filter_by_decisions,
    filter_possible_matches,
    filter_definite_non_matches,
)
from starloom.llm.texts import lower_ascii, text_or_empty
from starloom.plans.scratch import materialize
from starloom.plans.skew import find_hot_keys, skew_aware_join


def find_exact_duplicates(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    normalize: Callable[[Column], Column] = lower_ascii,
    prefix_length: int = 256,
) -> DataFrame:
    """Group duplicate texts and return each row's id, ``keep_id``, ``group_size``, ``kept`` and ``digest``.

    Texts are duplicates if they are identical after ``normalize``, which must map each character to one of the same
    UTF-8 length. The maximum id in each group is kept. A text is unique if no other text shares its length, or its
    length and the hash of its first ``prefix_length`` characters. Only the candidates left after both checks are
    re-read, normalized and hashed in full; ``digest`` is that SHA-256 hash, or null if the text did not need one.
    Texts are never shuffled.

    Null text is treated as an empty string. Duplicate rows each count towards ``group_size`` and get the same result.
    A null id is kept only if its group has no other id.
    """
    text = text_or_empty(text_column)
    length = octet_length(text)
    prefix_hash = xxhash64(length, normalize(substring(text, 1, prefix_length)))
    texts = documents.select(
        col(id_column).alias("id"),
        text.alias("text"),
        length.alias("length"),
        prefix_hash.alias("prefix"),
    )
    fingerprints = materialize(texts.drop("text"), "text-outlines")

    lengths = materialize(
        _find_duplicate_keys(fingerprints, "length"), "shared-lengths"
    )
    same_length = skew_aware_join(
        fingerprints,
        lengths,
        ["length"],
        "left_semi",
        find_hot_keys(lengths, ["length"], "count"),
    )
    candidate_bitmap = build_key_bitmap(
        _find_duplicate_keys(same_length, "prefix"), "prefix"
    )

    hashed = filter_possible_matches(texts, "prefix", candidate_bitmap).select(
        "id", sha2(normalize(col("text")), 256).alias("digest")
    )
    hashed = materialize(hashed, "text-digests")
    groups = hashed.groupBy("digest").agg(
        F.max("id").alias("keep_id"), count("*").alias("group_size")
    )
    groups = materialize(groups, "equal-texts")
    grouped = skew_aware_join(
        hashed, groups, ["digest"], hot=find_hot_keys(groups, ["digest"], "group_size")
    )

    unique = filter_definite_non_matches(
        fingerprints, "prefix", candidate_bitmap
    ).select("id", col("id").alias("keep_id"), lit(1).cast("long").alias("group_size"))
    is_canonical = col("id").eqNullSafe(col("keep_id"))
    return grouped.unionByName(unique, allowMissingColumns=True).select(
        col("id").alias(id_column),
        "keep_id",
        "group_size",
        is_canonical.alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Keep one document, with all its columns, from each group found by ``find_exact_duplicates``.

    Duplicate rows are kept once. Distinct texts that share an id, including a null id, are all kept if any of them is.
    """
    groups = find_exact_duplicates(
        documents, id_column=id_column, text_column=text_column
    )
    return filter_by_decisions(documents, groups, col("kept"), id_column, text_column)


def _find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).count().filter(col("count") > 1)
