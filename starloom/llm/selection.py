"""Filter documents by decisions computed on narrow rows, without shuffling the text column.

Integer keys are hashed into a bitmap of at most ``SLOTS`` 64-bit rows, so it is always small enough to broadcast. Keys
can collide on a bit. Collisions never change the result; they only send more rows through the costlier exact join.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    expr,
    lit,
    pmod,
    row_number,
    shiftright,
    when,
    xxhash64,
)

from starloom.plans.ranking import top_n
from starloom.plans.scratch import materialize
from starloom.plans.skew import find_hot_keys, skew_aware_join

# Prime, so that evenly spaced keys spread over all slots. Up to 33 million consecutive ids map without collisions.
SLOTS = 524_287


def _word_index(key: Column) -> Column:
    return pmod(shiftright(key, 6), lit(SLOTS))


def _bit_mask(key: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("long"), pmod(key, lit(64)).cast("int")
    )


def _filter_by_bitmap(
    df: DataFrame, key: Column, bitmap: DataFrame, bits: Column
) -> DataFrame:
    """Keep rows whose key bit is set. If no bits are set, AQE detects the empty broadcast and skips scanning ``df``."""
    nonzero_words = bitmap.select("slot", bits.alias("bits")).filter(col("bits") != 0)
    is_set = (_word_index(key) == nonzero_words["slot"]) & (
        _bit_mask(key).bitwiseAND(nonzero_words["bits"]) != 0
    )
    return df.join(broadcast(nonzero_words), is_set, "left_semi")


def build_key_bitmap(df: DataFrame, key: str) -> DataFrame:
    """Build and materialize the bitmap for a key column of type long."""
    return materialize(
        df.groupBy(_word_index(col(key)).alias("slot")).agg(
            bit_or(_bit_mask(col(key))).alias("bits")
        ),
        "bitmap",
    )


def filter_possible_matches(df: DataFrame, key: str, bitmap: DataFrame) -> DataFrame:
    """Return all rows whose key is in the bitmap, plus false positives caused by collisions."""
    return _filter_by_bitmap(df, df[key], bitmap, col("bits"))


def filter_definite_non_matches(
    df: DataFrame, key: str, bitmap: DataFrame
) -> DataFrame:
    """Return exactly the rows that ``filter_possible_matches`` excludes."""
    is_set = (_word_index(df[key]) == bitmap["slot"]) & (
        _bit_mask(df[key]).bitwiseAND(bitmap["bits"]) != 0
    )
    return df.join(broadcast(bitmap), is_set, "left_anti")


def filter_by_decisions(
    documents: DataFrame,
    decisions: DataFrame,
    wanted: Column,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the documents, with all columns, whose row in ``decisions`` satisfies the predicate ``wanted``.

    ``decisions`` must have a row with the matching id for every row of ``documents``. A document whose bit is not
    shared with a rejected or duplicate id passes on the bitmap alone; only ambiguous documents are joined by id. Rows
    with the same id, including null, are kept if any of them satisfies the predicate, and are deduplicated by text.
    """

    def to_bitmap_key(ids: Column) -> Column:
        is_integer = dict(documents.dtypes)[id_column] in ("int", "bigint")
        return coalesce(ids.cast("long"), lit(0)) if is_integer else xxhash64(ids)

    by_id = decisions.groupBy(col(id_column).alias("id"))
    id_decisions = materialize(
        by_id.agg(bool_or(wanted).alias("wanted"), count("*").alias("rows")), "fates"
    )
    bit = _bit_mask(to_bitmap_key(col("id")))
    flags = {
        "wanted": col("wanted"),
        "unwanted": ~col("wanted").eqNullSafe(True),
        "repeated": col("rows") > 1,
    }
    masks = (
        bit_or(when(condition, bit).otherwise(0)).alias(name)
        for name, condition in flags.items()
    )
    bitmap = materialize(
        id_decisions.groupBy(_word_index(to_bitmap_key(col("id"))).alias("slot")).agg(
            *masks
        ),
        "bitmap",
    )

    def filter_by_bits(bits: str) -> DataFrame:
        return _filter_by_bitmap(
            documents, to_bitmap_key(documents[id_column]), bitmap, expr(bits)
        )

    deduplicated = filter_by_bits("wanted & repeated").dropDuplicates(
        [id_column, text_column]
    )
    ambiguous = filter_by_bits("wanted & unwanted & ~repeated").union(deduplicated)
    selected_ids = id_decisions.filter("wanted")
    confirmed = ambiguous.join(
        selected_ids, ambiguous[id_column].eqNullSafe(selected_ids["id"]), "left_semi"
    )
    return filter_by_bits("wanted & ~unwanted & ~repeated").union(confirmed)


def sample_training_examples(
    examples: DataFrame, size: int, by: Sequence[str] = ()
) -> DataFrame:
    """Sample at most ``size`` distinct rows per group, adding the sampling hash as ``draw``.

    The sample depends only on row content, so it is deterministic and duplicates carry no extra weight.
    Only hashes are ranked, so only the sampled texts are shuffled.
    """
    hashed_df = examples.withColumn("draw", xxhash64(*examples.columns))
    hashes = hashed_df.select(*by, "draw").distinct()
    if by:
        hashes = materialize(hashes, "draws")
        counts = materialize(hashes.groupBy(*by).count(), "draw-counts")
        # Hashes are uniformly distributed, so high values can be pruned before ranking, however large the group.
        is_candidate = (col("draw") / 2.0**64 + 0.5) * col(
            "count"
        ) <= size + 8 * math.sqrt(size) + 32
        candidates = skew_aware_join(
            hashes, counts, by, hot=find_hot_keys(counts, by, "count")
        ).filter(is_candidate)
        ranked = candidates.withColumn(
            "rank", row_number().over(Window.partitionBy(*by).orderBy("draw"))
        )
        cutoffs = (
            ranked.filter(col("rank") <= size)
            .groupBy(*by)
            .agg(F.max("draw").alias("_cut"))
        )
        hashed_df = skew_aware_join(
            hashed_df,
            materialize(cutoffs, "sample-cuts"),
            by,
            hot=find_hot_keys(counts, by, "count"),
        )
    else:
        cutoff = top_n(hashes, [col("draw")], size).agg(F.max("draw")).first()[0]
        hashed_df = hashed_df.withColumn("_cut", lit(cutoff).cast("long"))
    return hashed_df.filter(col("draw") <= col("_cut")).drop("_cut").distinct()
