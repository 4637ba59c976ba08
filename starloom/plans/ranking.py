"""Top-N and ranking helpers that never sort an unbounded group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from starloom.plans.scratch import materialize
from starloom.plans.sizes import input_bytes
from starloom.plans.skew import merge_group

ONE_MERGE_BYTES = 128 * 2**30

SortOrder = Sequence[Column]


def _check_limit(limit: int) -> None:
    if limit < 0:
        raise ValueError(f"a limit cannot be negative, but it is {limit}")


def top_n(df: DataFrame, order_by: SortOrder, limit: int) -> DataFrame:
    """Return the top ``limit`` rows. Each task computes a local top-N, and a single task merges the results.

    Very large inputs have too many tasks for a single merge, so their partial results are first merged in groups.
    """
    _check_limit(limit)
    if input_bytes(df) > ONE_MERGE_BYTES:
        grouped_df = df.withColumn("_merge_group", merge_group())
        df = top_per_group(
            grouped_df, ["_merge_group"], order_by, limit, "_position"
        ).select(*df.columns)
    return df.orderBy(*order_by).limit(limit)


def with_row_number(
    small_df: DataFrame, order_by: SortOrder, name: str = "rank"
) -> DataFrame:
    """Prepend a 1-based row number column to a DataFrame of bounded size. For large tables, use ``rank_all``."""
    return small_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(name), "*"
    )


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    limit: int,
    name: str = "rank",
) -> DataFrame:
    """Return the top ``limit`` rows of each group, numbered from 1.

    Each task keeps at most ``limit`` rows per group before the shuffle, so a huge group costs no more than a small
    one. Spark adds this step automatically (``WindowGroupLimit``) for small limits; larger limits apply it explicitly.
    """
    _check_limit(limit)

    def rank_and_limit(input_df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return input_df.withColumn(name, row_number).filter(col(name) <= limit)

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = rank_and_limit(
            df.withColumn("_share", spark_partition_id()), [*group_cols, "_share"]
        ).drop("_share", name)
    return rank_and_limit(df, group_cols)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, group_cols, order_by, 1, "_position").drop("_position")


def rank_all(df: DataFrame, order_by: SortOrder, name: str = "rank") -> DataFrame:
    """Assign global 1-based row numbers to a large table in parallel.

    Rows are range-partitioned, numbered within each partition, then offset by the row count of preceding partitions.
    The sorted rows are materialized first because recomputing them would resample the range boundaries.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        ),
        "ranges",
    )
    # One row per shuffle partition, which bounds both the window and the broadcast.
    partition_stats_df = sorted_df.groupBy("_range").agg(
        count("*").alias("_rows"), F.max("_id").alias("_last_id")
    )
    last_rank = F.sum("_rows").over(Window.orderBy("_range"))
    offsets_df = broadcast(
        partition_stats_df.select(
            "_range", (last_rank - col("_last_id")).alias("_shift")
        )
    )
    return sorted_df.join(offsets_df, "_range").select(
        *df.columns, (col("_id") + col("_shift")).alias(name)
    )
