"""Near-duplicate detection with SimHash and the pigeonring principle (Qin and Xiao, 2018).

Split two fingerprints that differ in at most t bits into a ring of t + 1 segments. Then there is a segment from which
every chain of l consecutive segments differs in at most l * t / (t + 1) bits. So that segment is equal, and the next
has at most one differing bit, which leaves one of its halves equal too. Those bits form the bucket key. Within a
bucket, chains of increasing length prune candidate pairs before the full Hamming distance check. No match is missed.
"""

import itertools
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode

from starloom.llm.buckets import (
    LinkFinder,
    assign_component_ids,
    find_tile_links,
    assign_tiles,
)
from starloom.llm.selection import filter_by_decisions
from starloom.llm.texts import apply_in_chunks, text_or_empty
from starloom.plans.scratch import materialize
from starloom.plans.skew import find_hot_keys, skew_aware_join

SEED = 42
SHINGLE_LENGTH = 3
MAX_DISTANCE = 3

_SHINGLE_BATCH_SIZE = 2**16 - 1


def simhash(text: Column, shingle_length: int = SHINGLE_LENGTH) -> Column:
    """Compute the fingerprint as a long: a bit is set if it is set in the XXH64 of more than half the shingles.

    A-Z is lowercased, words are split on ASCII whitespace, and repeated shingles count each time. A text shorter than
    a shingle is treated as a single shingle, and a text without words has fingerprint zero.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(text or b"", shingle_length)
                for text in texts.to_pylist()
            ],
            pa.int64(),
        )

    return apply_in_chunks(compute_fingerprints, text.cast("binary"), "long")


def simhash_groups(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_length: int = SHINGLE_LENGTH,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's id, ``fingerprint``, ``component_id`` (smallest id in its connected component) and ``kept``.

    Texts without words, including nulls, have fingerprint zero and are matched like any other. Duplicate rows get the
    same result. A null id is kept only if its component has no other id.
    """
    fingerprint = simhash(text_or_empty(text_column), shingle_length)
    fingerprints = documents.select(id_column, fingerprint.alias("fingerprint"))
    return fingerprint_groups(
        fingerprints, id_column=id_column, max_distance=max_distance
    )


def fingerprint_groups(
    fingerprints: DataFrame,
    *,
    id_column: str = "doc_id",
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Like ``simhash_groups``, for rows with a precomputed ``fingerprint``. Only distinct fingerprints are searched."""
    if not 0 <= max_distance < 32:
        raise ValueError(
            f"the distance must be from 0 to 31 bits, but it is {max_distance}"
        )
    fingerprints = materialize(
        fingerprints.select(id_column, "fingerprint").toDF("id", "node"), "fingerprints"
    )
    nodes = fingerprints.groupBy("node").agg(
        F.min("id").alias("first_id"), count("*").alias("copies")
    )
    nodes = materialize(nodes, "distinct-fingerprints")

    table_masks = SimHashTableMasks(max_distance)
    bucket_keys = array(
        *(
            col("node").bitwiseAND(int(mask.astype(np.int64)))
            for mask in table_masks.bucket_masks
        )
    )
    members = nodes.select(
        "node", "copies", posexplode(bucket_keys).alias("table", "bucket")
    )
    links = find_tile_links(
        assign_tiles(members).withColumn("value", col("node")), table_masks.matcher
    )

    labelled_nodes = nodes.join(assign_component_ids(nodes, links), "node", "left")
    components = labelled_nodes.select(
        "node", coalesce("component_id", "first_id").alias("component_id")
    )
    return skew_aware_join(
        fingerprints, components, ["node"], hot=find_hot_keys(nodes, ["node"], "copies")
    ).select(
        col("id").alias(id_column),
        col("node").alias("fingerprint"),
        "component_id",
        col("id").eqNullSafe(col("component_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_length: int = SHINGLE_LENGTH,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each ``simhash_groups`` component, with all its columns.

    Duplicate rows are kept once. Distinct texts that share an id, including null, are all kept if any of them is.
    """
    groups = simhash_groups(
        documents,
        id_column=id_column,
        text_column=text_column,
        shingle_length=shingle_length,
        max_distance=max_distance,
    )
    return filter_by_decisions(documents, groups, col("kept"), id_column, text_column)


class SimHashTableMasks:
    """Bit masks for the hash tables. Table ``2 * s + h`` is keyed on segment s plus half h of the next segment."""

    def __init__(self, max_distance: int):
        self.max_distance = max_distance
        segments = np.array_split(np.arange(64, dtype=np.uint64), max_distance + 1)
        self.bucket_masks, self.chains = [], []
        for start in range(len(segments)):
            rotated = segments[start:] + segments[:start]
            chains = [
                (
                    _build_bit_mask(*rotated[:length]),
                    length * max_distance // len(segments),
                )
                for length in range(2, len(segments))
            ]
            for half in np.array_split(rotated[1 % len(segments)], 2):
                self.bucket_masks.append(_build_bit_mask(rotated[0], half))
                self.chains.append(chains)

    def matcher(self, table: int, fingerprints: pa.Array) -> LinkFinder:
        """Return a function that finds near-duplicate pairs among fingerprints in one bucket of this table."""
        return partial(self._links, table, fingerprints.to_numpy().view(np.uint64))

    def _links(
        self, table: int, fingerprints: np.ndarray, left: slice, right: slice
    ) -> tuple[np.ndarray, np.ndarray]:
        diff_bits = (fingerprints[left, None] ^ fingerprints[right]).ravel()
        pairs = np.arange(len(diff_bits))
        for chain_mask, threshold in self.chains[table]:
            is_candidate = np.bitwise_count(diff_bits & chain_mask) <= threshold
            pairs = pairs[is_candidate]
            diff_bits = diff_bits[is_candidate]
        return np.divmod(
            pairs[np.bitwise_count(diff_bits) <= self.max_distance],
            len(fingerprints[right]),
        )


def _build_bit_mask(*positions: np.ndarray) -> np.uint64:
    return np.bitwise_or.reduce(np.uint64(1) << np.concatenate(positions))


def _compute_fingerprint(text: bytes, shingle_length: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    length = min(shingle_length, len(words))
    shingle_count = len(words) - length + 1
    shingles = map(
        b" ".join,
        zip(*(itertools.islice(words, start, None) for start in range(length))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(SEED)),
        "<u8",
        shingle_count,
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, shingle_count, _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > shingle_count).tobytes(), "little", signed=True
    )
