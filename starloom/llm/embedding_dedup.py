"""Near-duplicate embedding detection using random-hyperplane LSH, exact cosine similarity and connected components."""

import math
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    forall,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from starloom.llm.buckets import (
    LinkFinder,
    assign_component_ids,
    find_tile_links,
    assign_tiles,
)
from starloom.llm.texts import apply_in_chunks, to_list_array
from starloom.plans.scratch import materialize
from starloom.plans.skew import find_hot_keys, skew_aware_join

_VECTOR_BATCH_SIZE = 1_024
_ROUNDING_TOLERANCE = 1e-9


def find_embedding_duplicates(
    embeddings: DataFrame,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    threshold: float = 0.95,
    miss_rate: float = 1e-4,
    bits: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns each row's id, ``n_links`` to other rows, ``component_id`` (the minimum id in its component) and ``kept``.

    Two vectors are linked if they share a bucket in any hash table and their double-precision cosine similarity is at
    least ``threshold``. Each hash key has ``bits`` sign bits, by default enough for about 16 buckets per distinct
    vector. The number of tables is chosen so that a pair exactly at the threshold is missed with probability at most
    ``miss_rate``, making recall independent of dataset size; more similar pairs are missed far less often. Identical
    vectors are hashed and compared only once.

    Vectors that are null, empty or all zeros, or contain a null or non-finite element, are never linked, and neither
    are vectors of different dimensions. Duplicate rows link to each other. A null id is kept only if its component has
    no other id.
    """
    if not (0 < threshold < 1 and 0 < miss_rate < 1):
        raise ValueError("the threshold and the miss rate must lie between 0 and 1")
    vectors = embeddings.select(
        col(id_column).alias("id"), col(vector_column).alias("value")
    )
    digest = struct(
        xxhash64("value").alias("low"), xxhash64(size("value"), "value").alias("high")
    )
    vectors = vectors.withColumn(
        "digest", when(_is_finite_nonzero(col("value")), digest)
    )
    valid = vectors.filter(col("digest").isNotNull())

    nodes = valid.groupBy("digest", "value").agg(
        F.min("id").alias("first_id"), count("*").alias("copies")
    )
    nodes = materialize(
        nodes.withColumn("node", monotonically_increasing_id()), "distinct-vectors"
    )
    lsh = HyperplaneLSH(
        threshold, miss_rate, bits or nodes.count().bit_length() + 4, seed
    )
    keys = nodes.select(
        "node",
        apply_in_chunks(lsh.key_lists, col("value"), "array<long>").alias("keys"),
    )
    members = materialize(keys, "sign-keys").select(
        "node", posexplode("keys").alias("table", "bucket")
    )
    candidates = assign_tiles(members).join(
        nodes.select("node", "value", "copies"), "node"
    )
    links = materialize(
        find_tile_links(candidates, lsh.matcher, lsh.screen), "vector-links"
    )

    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    labels = nodes.join(degrees, "node", "left").join(
        assign_component_ids(nodes, links), "node", "left"
    )
    labels = labels.select(
        "digest",
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        coalesce("component_id", "first_id").alias("component_id"),
    )
    labelled = skew_aware_join(
        valid.drop("value"),
        labels,
        ["digest"],
        hot=find_hot_keys(nodes, ["digest"], "copies"),
    )
    invalid = vectors.filter(col("digest").isNull()).select(
        "id", lit(0), col("id").alias("component_id")
    )
    is_canonical = col("id").eqNullSafe(col("component_id"))
    result = (
        labelled.select("id", "n_links", "component_id")
        .union(invalid)
        .withColumn("kept", is_canonical)
    )
    return result.withColumnRenamed("id", id_column)


class HyperplaneLSH:
    """Random-hyperplane LSH. Projections are sums of integers, so hash keys are deterministic across tasks."""

    def __init__(self, threshold: float, miss_rate: float, bits: int, seed: int):
        collision_probability = (1 - math.acos(threshold) / math.pi) ** bits
        self.tables = math.ceil(
            math.log(miss_rate) / math.log1p(-collision_probability)
        )
        self.threshold = threshold
        self.bits = bits
        self.seed = seed
        self._normals = np.empty((0, 0))

    def keys(self, vectors: np.ndarray, num_tables: int) -> np.ndarray:
        """Return hash keys for the first ``num_tables`` tables, one row per vector from ``_rescale_vectors``."""
        if self._normals.shape[1] != vectors.shape[1]:
            shape = (self.tables * self.bits, vectors.shape[1])
            self._normals = np.rint(
                np.random.default_rng(self.seed).normal(0, 2**10, shape)
            )
        keys = np.empty((len(vectors), num_tables), np.int64)
        for start in range(0, len(vectors), _VECTOR_BATCH_SIZE):
            batch = np.rint(vectors[start : start + _VECTOR_BATCH_SIZE] * 2**22)
            signs = (batch @ self._normals[: num_tables * self.bits].T > 0).reshape(
                len(batch), num_tables, self.bits
            )
            keys[start : start + len(batch)] = signs @ (1 << np.arange(self.bits))
        # Include the dimension in the key so that all vectors in a bucket have the same dimension.
        return keys | vectors.shape[1] << self.bits

    def key_lists(self, vectors: pa.Array) -> pa.Array:
        """Return a list of hash keys for each vector, one per table."""
        dims = pc.list_value_length(vectors).to_numpy()
        keys = np.empty((len(vectors), self.tables), np.int64)
        for dim in np.unique(dims):
            keys[dims == dim] = self.keys(
                _rescale_vectors(vectors.filter(dims == dim)), self.tables
            )
        return to_list_array(pa.array(keys.ravel()), np.full(len(vectors), self.tables))

    def screen(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Return whether each pair of equal-dimension vectors may meet the threshold, allowing for rounding error."""
        dims = pc.list_value_length(left).to_numpy()
        similarities = np.empty(len(left))
        for dim in np.unique(dims):
            a, b = (
                _rescale_vectors(side.filter(dims == dim)) for side in (left, right)
            )
            similarities[dims == dim] = np.vecdot(a, b) / np.sqrt(
                np.vecdot(a, a) * np.vecdot(b, b)
            )
        return similarities >= self.threshold - _ROUNDING_TOLERANCE

    def matcher(self, table_index: int, vectors: pa.Array) -> LinkFinder:
        """Build a ``LinkFinder`` for vectors sharing a bucket in this table, skipping pairs seen in earlier tables."""
        scaled = _rescale_vectors(vectors)
        norms = np.sqrt(np.einsum("ij,ij->i", scaled, scaled))
        get_earlier_keys = cache(lambda: self.keys(scaled, table_index).T.copy())

        def find_links(left: slice, right: slice) -> tuple[np.ndarray, np.ndarray]:
            is_similar = (
                scaled[left] @ scaled[right].T / (norms[left, None] * norms[right])
                >= self.threshold
            )
            a, b = np.nonzero(np.triu(is_similar, left.start - right.start + 1))
            # Most buckets contain only false-positive collisions, so recompute keys only if there is a match.
            for keys in get_earlier_keys() if len(a) else ():
                is_new_pair = keys[left][a] != keys[right][b]
                a, b = a[is_new_pair], b[is_new_pair]
                if not len(a):
                    break
            return a, b

        return find_links


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return is_finite & exists(vector, lambda value: value != 0)


def _rescale_vectors(vectors: pa.Array) -> np.ndarray:
    """Convert equal-dimension vectors to a rescaled float64 matrix.

    Each vector is scaled by a power of two, which is exact and prevents overflow or underflow when squaring.
    """
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
