"""Size-based broadcast and partitioning heuristics. They use file sizes or row count bounds and trigger no job."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

MAX_BROADCAST_ROWS = 50_000

_MIN_PARTITION_BYTES = 2**18
_TARGET_PARTITION_BYTES = 32 * 2**20


def _bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the files and tables that ``df`` reads."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(_bytes(leaf_nodes.apply(index)) for index in range(leaf_nodes.size()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the optimizer's size of ``frame`` is within ``spark.sql.autoBroadcastJoinThreshold``.

    That size is exact for a stored table and on the high side after a filter, aggregate or join.
    """
    size_bytes = _bytes(df._jdf.queryExecution().optimizedPlan())
    return size_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if ``max_rows``, a known upper bound on the row count, is small enough to be safe."""
    return broadcast(df) if max_rows <= MAX_BROADCAST_ROWS else df


def shuffle_partitions(df: DataFrame) -> int:
    """The session's ``spark.sql.shuffle.partitions``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions(df: DataFrame) -> int:
    """Estimate a partition count for cases where adaptive query execution may not choose one, such as cached data.

    Large inputs use the session's setting. Small inputs get fewer partitions: enough to use all cores, unless that
    would make the partitions too small.
    """
    size_bytes = input_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    parallelism = min(num_cores, math.ceil(size_bytes / _MIN_PARTITION_BYTES))
    return min(
        shuffle_partitions(df),
        max(2, parallelism, math.ceil(size_bytes / _TARGET_PARTITION_BYTES)),
    )
