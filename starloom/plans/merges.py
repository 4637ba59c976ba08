"""Merge strategies that reduce rows to one per key. Results are independent of row order and batching."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, struct, when


class MergeStrategy(ABC):
    """A rule for merging rows with the same key, expressed both as an aggregation and as a pairwise merge."""

    @abstractmethod
    def __call__(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Aggregate ``df`` to one row per key."""

    @abstractmethod
    def of_two(self, name: str) -> Column:
        """Return the merged value of column ``name`` from the joined rows aliased ``old`` and ``new``."""

    def joined(self, old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Merge two tables with a full outer join, reading each once. Both must have unique, non-null keys."""
        join_condition = [F.col(f"old.{key}") == F.col(f"new.{key}") for key in keys]

        def merge_column(name: str) -> Column:
            unmatched_value = when(
                F.col(f"old.{keys[0]}").isNull(), F.col(f"new.{name}")
            )
            unmatched_value = unmatched_value.when(
                F.col(f"new.{keys[0]}").isNull(), F.col(f"old.{name}")
            )
            return unmatched_value.otherwise(
                F.col(f"old.{name}") if name in keys else self.of_two(name)
            ).alias(name)

        return (
            old.alias("old")
            .join(new.alias("new"), join_condition, "full")
            .select(*map(merge_column, old.columns))
        )


class SumMerge(MergeStrategy):
    """Sum every non-key column."""

    def __call__(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in df.columns if name not in keys)
        return df.groupBy(*keys).agg(*sums).select(*df.columns)

    def of_two(self, name: str) -> Column:
        old = F.col(f"old.{name}")
        new = F.col(f"new.{name}")
        return coalesce(old + new, old, new)


class LatestVersionMerge(MergeStrategy):
    """Keep the latest row per key, ordered by the ``version`` columns with nulls lowest.

    Rows with equal versions are treated as duplicates. Columns in ``flags`` are combined with a logical OR across all
    rows of the key instead of being taken from the latest row.
    """

    def __init__(self, *version: str, flags: Sequence[str] = ()):
        self.version = version
        self.flags = flags

    def __call__(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        value_cols = (
            name
            for name in df.columns
            if name not in (*keys, *self.version, *self.flags)
        )
        latest = F.max(struct(*self.version, *value_cols)).alias("_winner")
        merged = df.groupBy(*keys).agg(
            latest, *(bool_or(name).alias(name) for name in self.flags)
        )
        return merged.select(*keys, *self.flags, "_winner.*").select(*df.columns)

    def of_two(self, name: str) -> Column:
        old = F.col(f"old.{name}")
        new = F.col(f"new.{name}")
        old_version, new_version = (
            struct(*(f"{side}.{col}" for col in self.version))
            for side in ("old", "new")
        )
        return (
            old | new
            if name in self.flags
            else when(new_version > old_version, new).otherwise(old)
        )
