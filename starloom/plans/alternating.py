"""Alternating updates on a bipartite graph: each side's values are computed in turn from the other side's."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from starloom.plans.scratch import cached, materialize
from starloom.plans.sizes import estimate_partitions
from starloom.plans.skew import (
    explode_salts,
    find_hot_keys,
    assign_salt,
    with_salt_count,
)

_CHECKPOINT_INTERVAL = 2


@dataclass(frozen=True)
class BipartiteSide:
    """One side of a bipartite graph, with its nodes identified by the ``key`` column.

    ``update`` takes the column of neighbor values and returns an expression that aggregates over a node's edges to
    compute its new value.
    """

    key: str
    update: Callable[[Column], Column]

    @property
    def slices(self) -> str:
        """Name of the column that holds each node's salt bucket count."""
        return f"_{self.key}_slices"


def run_alternating_updates(
    edges: DataFrame,
    first: BipartiteSide,
    second: BipartiteSide,
    start: float,
    iterations: int,
) -> tuple[DataFrame, DataFrame]:
    """Update ``first`` and then ``second`` in each iteration, and return the ``value`` per node for both sides.

    ``second`` is initialized to ``start``. ``edges`` is read several times, so it should be materialized. It is
    partitioned once per side, with hot nodes salted, so an update shuffles only node values and partial aggregates.
    Values are checkpointed every few iterations to truncate lineage and limit recomputation after executor loss.
    """
    if iterations < 1:
        raise ValueError(f"at least one iteration is needed, not {iterations}")
    edges_with_salt_counts = edges
    for side in (first, second):
        edges_with_salt_counts = with_salt_count(
            edges_with_salt_counts, find_hot_keys(edges, [side.key]), side.slices
        )

    def partition_edges(side: BipartiteSide, other: BipartiteSide) -> DataFrame:
        salted = edges_with_salt_counts.withColumn(
            "_slice", assign_salt(col(side.slices), other.key)
        )
        return salted.repartition(
            estimate_partitions(edges), side.key, "_slice"
        ).sortWithinPartitions(side.key, "_slice")

    with cached(partition_edges(first, second)) as by_first, cached(
        partition_edges(second, first)
    ) as by_second:
        # Populate both caches: the planner only sees a cached table's partitioning once it has been computed.
        by_first.unionByName(by_second).count()
        first_values = _aggregate_by_node(
            by_second.withColumn("value", lit(start)), first
        )
        for iteration in range(1, iterations):
            second_values = _aggregate_by_node(
                _join_values_to_edges(first_values, first, by_first), second
            )
            first_values = _aggregate_by_node(
                _join_values_to_edges(second_values, second, by_second), first
            )
            if iteration % _CHECKPOINT_INTERVAL == 0 and iteration < iterations - 1:
                first_values = materialize(first_values, "node-values")
        first_values = materialize(first_values, "node-values")
    second_values = _aggregate_by_node(
        _join_values_to_edges(first_values, first, by_first), second
    )
    return first_values.drop(first.slices), second_values.drop(second.slices)


def _join_values_to_edges(
    values: DataFrame, side: BipartiteSide, edges: DataFrame
) -> DataFrame:
    salted_values = values.select(
        side.key, explode_salts(col(side.slices)).alias("_slice"), "value"
    )
    return edges.join(salted_values.hint("merge"), [side.key, "_slice"])


def _aggregate_by_node(edges: DataFrame, side: BipartiteSide) -> DataFrame:
    return edges.groupBy(side.key, side.slices).agg(
        side.update(col("value")).alias("value")
    )
