"""Find links (matching pairs) within hash buckets of any size without materializing a row per pair.

Each bucket is hash-partitioned into blocks, and each pair of blocks forms a tile that one task compares in memory. A
tile emits one row per linked node, with its union-find root and link count within that tile. A bucket with thousands
of near-duplicates is therefore distributed across many tasks without losing links, and adds only a few edges per node
to the graph.
"""

import itertools
from collections.abc import Callable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    xxhash64,
)

from starloom.plans.components import component_labels
from starloom.plans.scratch import materialize
from starloom.plans.sizes import shuffle_partitions
from starloom.plans.skew import find_hot_keys, skew_aware_join

SMALLEST_BLOCK = 256
LARGEST_BLOCK = 8_192
PAIRS_AT_ONCE = 2**20
LARGEST_SCREENED_TILE = 8

_TILE = ("table", "bucket", "low_block", "high_block")

# Takes two slices of a tile's rows and returns the indices of the linked pairs, relative to those slices.
LinkFinder = Callable[[slice, slice], tuple[np.ndarray, np.ndarray]]
# Takes two equal-length arrays and returns an element-wise mask of candidate pairs. Must have no false negatives.
PairPrefilter = Callable[[pa.Array, pa.Array], np.ndarray]


def assign_tiles(members: DataFrame) -> DataFrame:
    """Replicate each (``table``, ``bucket``, ``node``) row once per tile it belongs to, dropping singleton buckets.

    Block size scales with the square root of bucket size, which balances row replication against the work per tile.
    """
    keys = ["table", "bucket"]
    bucket_sizes = materialize(
        members.groupBy(*keys).count().filter(col("count") > 1), "bucket-sizes"
    )
    block_size = least(
        greatest(8 * sqrt("count"), lit(SMALLEST_BLOCK)), lit(LARGEST_BLOCK)
    )
    num_blocks = ceil(col("count") / block_size)
    return (
        skew_aware_join(
            members, bucket_sizes, keys, hot=find_hot_keys(bucket_sizes, keys, "count")
        )
        .withColumn("block", pmod(xxhash64("node"), num_blocks))
        .withColumn("other", explode(sequence(lit(0).cast("long"), num_blocks - 1)))
        .withColumns(
            {
                "low_block": least("block", "other"),
                "high_block": greatest("block", "other"),
            }
        )
        .drop("count", "other")
    )


def find_tile_links(
    tiled: DataFrame,
    matcher: Callable[[int, pa.Array], LinkFinder],
    prefilter: PairPrefilter | None = None,
) -> DataFrame:
    """Compare the rows within each tile from ``assign_tiles``.

    Rows must also have a ``value`` and a ``copies`` duplicate count. ``matcher`` is called with each tile's hash table
    index and values. The optional ``prefilter`` checks all small tiles in a batch at once, which avoids a ``matcher``
    call for the many tiles that contain only false-positive collisions. It does not affect the result.

    Returns each linked ``node`` with its ``root`` and number of ``links`` in the tile, weighted by its neighbours'
    ``copies``.
    """

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile_results = (
            _find_tile_components(tile, matcher)
            for tile in _iter_tiles(batches, prefilter)
        )
        for chunk in itertools.batched(
            (result for result in tile_results if result.size), 256
        ):
            yield pa.record_batch(
                list(np.concatenate(chunk, axis=1)), ["node", "root", "links"]
            )

    # Tiles are small but compute-heavy, so adaptive query execution must not coalesce partitions by size.
    partitioned = tiled.repartition(
        shuffle_partitions(tiled), *_TILE
    ).sortWithinPartitions(*_TILE, "block", "node")
    return partitioned.mapInArrow(compare_tiles, "node long, root long, links long")


def assign_component_ids(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Give each ``node`` from ``find_tile_links`` a ``component_id``: the minimum ``first_id`` in its component."""
    labels = component_labels(links.select("root", "node").distinct())
    labelled = materialize(
        labels.join(nodes.select("node", "first_id"), "node"), "linked-nodes"
    )
    components = labelled.groupBy("component").agg(
        F.min("first_id").alias("component_id"), count("*").alias("nodes")
    )
    components = materialize(components, "component-names")
    joined = skew_aware_join(
        labelled,
        components,
        ["component"],
        hot=find_hot_keys(components, ["component"], "nodes"),
    )
    return joined.select("node", "component_id")


def _iter_tiles(
    batches: Iterator[pa.RecordBatch], prefilter: PairPrefilter | None
) -> Iterator[pa.RecordBatch]:
    def iter_tile_slices() -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in filter(len, batches):
            keys = np.column_stack([batch[name].to_numpy() for name in _TILE])
            starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
            sizes = np.diff(starts, append=len(batch))
            selected = (
                _prefilter_tiles(batch["value"], sizes, prefilter)
                if prefilter
                else slice(None)
            )
            for start, size in zip(starts[selected], sizes[selected]):
                yield keys[start].tolist(), batch.slice(start, size)

    for _, group in itertools.groupby(iter_tile_slices(), itemgetter(0)):
        parts = [part for _, part in group]
        yield parts[0] if len(parts) == 1 else pa.concat_batches(parts)


def _prefilter_tiles(
    values: pa.Array, sizes: np.ndarray, prefilter: PairPrefilter
) -> np.ndarray:
    """Return a mask over consecutive tiles of the given sizes, false only if no pair in a tile passes ``prefilter``."""
    is_candidate = sizes > LARGEST_SCREENED_TILE
    tile_ids = np.repeat(np.arange(len(sizes)), sizes)
    # Always keep the first and last tiles, which may have more rows in adjacent batches.
    is_candidate[[0, -1]] = True
    for offset in range(1, LARGEST_SCREENED_TILE):
        rows = np.flatnonzero(
            (tile_ids[:-offset] == tile_ids[offset:]) & ~is_candidate[tile_ids[offset:]]
        )
        is_candidate[
            tile_ids[rows[prefilter(values.take(rows), values.take(rows + offset))]]
        ] = True
    return is_candidate


def _find_tile_components(
    tile: pa.RecordBatch, matcher: Callable[[int, pa.Array], LinkFinder]
) -> np.ndarray:
    nodes, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    find_links = matcher(tile["table"][0].as_py(), tile["value"])
    low_end = blocks.searchsorted(tile["low_block"][0].as_py(), "right")
    high_start = blocks.searchsorted(tile["high_block"][0].as_py())
    roots = np.arange(len(tile))
    degrees = np.zeros(len(tile), np.int64)
    chunk_size = max(1, PAIRS_AT_ONCE // len(tile))
    for start in range(0, low_end, chunk_size):
        left = slice(start, min(start + chunk_size, low_end))
        right = slice(max(high_start, start + 1), len(tile))
        a, b = find_links(left, right)
        is_ordered = a + left.start < b + right.start
        if is_ordered.any():
            a = a[is_ordered] + left.start
            b = b[is_ordered] + right.start
            np.add.at(degrees, a, copies[b])
            np.add.at(degrees, b, copies[a])
            roots = _union_roots(roots, a, b)
    return np.stack([nodes, nodes[roots], degrees])[:, degrees > 0]


def _union_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Run union-find, attaching each root to its smallest neighbour until both endpoints of every link share a root."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
