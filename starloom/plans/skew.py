"""Helpers for handling data skew in joins and merges."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from starloom.plans.sizes import MAX_BROADCAST_ROWS, fits_broadcast

ROWS_PER_SLICE = 50_000
MERGE_GROUPS = 256


def merge_group() -> Column:
    """Bucket partitions into a fixed number of merge groups, so no single task merges every partial result."""
    return pmod(spark_partition_id(), lit(MERGE_GROUPS))


def find_hot_keys(
    df: DataFrame, key_cols: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return the keys with too many rows for one task, each with its number of salt buckets in ``_slices``.

    If ``df`` is already aggregated, ``weight`` names its row count column. The result is capped at
    ``MAX_BROADCAST_ROWS`` so it can be broadcast. Any key beyond the cap holds less than ``1 / MAX_BROADCAST_ROWS``
    of the rows and is left unsalted.
    """
    row_count = count("*") if weight is None else F.sum(weight)
    return (
        df.groupBy(*key_cols)
        .agg(row_count.alias("_rows"))
        .filter(col("_rows") > ROWS_PER_SLICE)
        .orderBy(desc("_rows"), *key_cols)
        .limit(MAX_BROADCAST_ROWS)
        .select(
            *key_cols, ceil(col("_rows") / ROWS_PER_SLICE).cast("int").alias("_slices")
        )
    )


def with_salt_count(df: DataFrame, hot: DataFrame, name: str = "_slices") -> DataFrame:
    """Add the salt bucket count for each row's key from ``hot`` (see ``find_hot_keys``), defaulting to 1."""
    key_cols = hot.columns[:-1]
    salt_counts_df = hot.select(
        struct(*key_cols).alias("_hot_key"), col("_slices").alias(name)
    )
    # Struct equality is null-safe for fields, so a hot null key is salted like any other.
    joined_df = df.join(
        broadcast(salt_counts_df), struct(*key_cols) == col("_hot_key"), "left"
    )
    return joined_df.drop("_hot_key").withColumn(name, coalesce(name, lit(1)))


def assign_salt(salt_count: Column, *hash_cols: Column | str) -> Column:
    """Compute a row's 0-based salt by hashing ``hash_cols``."""
    return when(
        salt_count > 1, pmod(xxhash64(*hash_cols), salt_count).cast("int")
    ).otherwise(0)


def explode_salts(salt_count: Column) -> Column:
    """Return a generator expression that replicates a row once per salt value."""
    return explode(sequence(lit(0), salt_count - 1))


def with_salt(df: DataFrame, hot: DataFrame) -> DataFrame:
    """Add the salt column ``_slice``, which is 0 unless the row's key is in ``hot``."""
    # Hashing the input partition ID spreads exact duplicates. The ID is stable across task retries.
    salt = assign_salt(col("_slices"), spark_partition_id(), *df.columns)
    return with_salt_count(df, hot).withColumn("_slice", salt).drop("_slices")


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    hot: DataFrame | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` that has few rows per key. ``how`` is inner, left, left_semi or left_anti.

    Uses a broadcast join where possible. Otherwise hot keys are salted, and only their lookup rows are replicated per
    salt value. Adaptive query execution cannot replace this: it does not split a skewed join when either side comes
    directly from an aggregate.

    Pass ``hot``, for all or some of the join keys, if there is a cheaper source than ``find_hot_keys`` on ``df``. Pass
    ``min_partitions`` to run a shuffle join in at least that many tasks, regardless of the session's setting.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(join_keys), how)
    if how == "inner" and fits_broadcast(df):
        return broadcast(df).join(lookup_df, list(join_keys))
    hot = find_hot_keys(df, join_keys) if hot is None else hot
    replicated_df = (
        with_salt_count(lookup_df, hot)
        .withColumn("_slice", explode_salts(col("_slices")))
        .drop("_slices")
    )
    salted_df, salted_keys = with_salt(df, hot), [*join_keys, "_slice"]
    if min_partitions is not None:
        salted_df, replicated_df = (
            side.repartition(min_partitions, *salted_keys)
            for side in (salted_df, replicated_df)
        )
    return salted_df.join(replicated_df, salted_keys, how).drop("_slice")


def drop_local_duplicates(stream_df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate rows by integer ID within each Arrow batch of a task's input.

    Streaming ``dropDuplicates`` has no map-side step, so all duplicates of a hot key would be shuffled to one task.
    Only the IDs are sent to Python; the rows, which may contain long text, stay in the JVM.
    """

    # Defined locally so it is serialized with the task and executors don't need this package installed.
    @arrow_udf("boolean")
    def is_first_occurrence(ids: pa.Array) -> pa.Array:
        return pa.array(pc.index_in(ids, ids).to_numpy() == np.arange(len(ids)))

    return stream_df.filter(is_first_occurrence.asNondeterministic()(id_column))


def exclude_keys(aggregated_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``aggregated_df`` whose key is not among the distinct keys in ``keys_df``.

    Uses an outer join because Spark would push an anti join below the aggregate, shuffling every input row by a
    potentially skewed key.
    """
    joined_df = aggregated_df.join(
        keys_df.withColumn("_listed", lit(True)), keys_df.columns, "left"
    )
    return joined_df.filter(col("_listed").isNull()).select(*aggregated_df.columns)
