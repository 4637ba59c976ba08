"""Connected components of a large graph, computed by iterative contraction."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from starloom.plans.scratch import materialize
from starloom.plans.skew import skew_aware_join

EDGES_PER_TASK = 500_000


def component_labels(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the component's smallest node ID.

    ``edges`` must have two string columns or two integer columns. Each step contracts every partition locally, and
    nodes that appear in multiple partitions link the results into a smaller graph. Partition size is bounded regardless
    of node degree or component size. Each step is materialized, so losing an executor requires recomputing at most
    part of one step.
    """
    edges = materialize(edges.toDF("a", "b").filter(col("a") != col("b")), "edges")
    parent_mappings = []
    while edge_count := edges.count():
        # Use all cores for the full graph, but only as many partitions as needed for the contracted graphs.
        min_partitions = (
            1 if parent_mappings else edges.sparkSession.sparkContext.defaultParallelism
        )
        num_partitions = max(min_partitions, math.ceil(edge_count / edges_per_task))
        partitioned = (
            edges.repartitionByRange(num_partitions, "a", "b")
            if num_partitions > 1
            else edges.repartition(1)
        )
        # Each node has at most one row per edge partition, which bounds the window size.
        parent = F.min("root").over(Window.partitionBy("node"))
        contracted = materialize(
            _find_partition_roots(partitioned).withColumn("parent", parent),
            "contraction",
        )
        parent_mappings.append(contracted.select("node", "parent").distinct())
        edges = (
            contracted.filter(col("root") != col("parent"))
            .select("parent", "root")
            .toDF("a", "b")
            .distinct()
        )

    labels = (
        parent_mappings.pop().toDF("node", "component")
        if parent_mappings
        else edges.toDF("node", "component")
    )
    for parents in reversed(parent_mappings):
        joined = skew_aware_join(
            parents, labels.toDF("parent", "component"), ["parent"], "left"
        )
        labels = materialize(
            joined.select("node", coalesce("component", "parent").alias("component")),
            "labels",
        )
    return labels


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the ``component_labels`` of a graph, with the ``size`` of each node's component."""
    labels = component_labels(edges, edges_per_task)
    sizes = labels.groupBy("component").agg(count("*").alias("size"))
    return skew_aware_join(labels, sizes, ["component"]).select(
        "node", "component", "size"
    )


def _find_partition_roots(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its local connected component, separately for each partition."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def contract_partition(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batches = list(batch_iter)
        if not batches:
            return
        endpoints = pa.chunked_array(
            [batch[name] for name in ("a", "b") for batch in batches]
        )
        nodes = endpoints.unique().sort()
        a, b = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        yield pa.record_batch({"node": nodes, "root": nodes.take(root)})

    node_type = edges.dtypes[0][1]
    return edges.mapInArrow(contract_partition, f"node {node_type}, root {node_type}")
