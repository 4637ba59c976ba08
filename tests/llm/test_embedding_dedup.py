import math

import numpy as np
import pyarrow as pa

from starloom.llm import buckets
from starloom.llm.embedding_dedup import HyperplaneLSH, find_embedding_duplicates
from tests.helpers import assert_rows
from tests.llm.brute_force import min_reachable_nodes
from tests.llm.corpus import with_conflicting_columns


def embeddings(spark, records):
    return spark.createDataFrame(records, "vec_id long, embedding array<double>")


def test_links_and_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(buckets, "LARGEST_BLOCK", 32)
    monkeypatch.setattr(buckets, "PAIRS_AT_ONCE", 500)
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(60, 24))
    dense_cluster = centroids[0] + rng.normal(0, 0.1, (150, 24))
    vectors = np.vstack(
        [
            centroids[rng.integers(60, size=280)] + rng.normal(0, 0.23, (280, 24)),
            dense_cluster,
            dense_cluster[:20],
        ]
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    component_ids = min_reachable_nodes(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, int(adjacency[n].sum()) - 1, component_ids[n], component_ids[n] == n)
        for n in range(len(vectors))
    ]
    assert_rows(
        find_embedding_duplicates(embeddings(spark, list(enumerate(vectors.tolist())))),
        expected,
    )


def test_prefiltering_small_tiles_preserves_links_across_batch_boundaries(
    spark, set_conf
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "23")
    rng = np.random.default_rng(3)
    bucket_ids = np.repeat(np.arange(400), rng.integers(2, 12, 400)).tolist()
    records = [
        (0, bucket, node, 1, rng.normal(size=3 + bucket % 2).tolist())
        for node, bucket in enumerate(bucket_ids)
    ]
    members_df = spark.createDataFrame(
        records, "table int, bucket long, node long, copies long, value array<double>"
    )
    tiled_df = buckets.assign_tiles(members_df)
    lsh = HyperplaneLSH(0.95, miss_rate=0.01, bits=8, seed=0)
    baseline_links = buckets.find_tile_links(tiled_df, lsh.matcher).collect()
    assert 50 < len({bucket_ids[row["node"]] for row in baseline_links}) < 200
    assert_rows(
        buckets.find_tile_links(tiled_df, lsh.matcher, lsh.screen),
        [tuple(row) for row in baseline_links],
    )


def test_lsh_meets_target_recall_at_similarity_threshold():
    rng = np.random.default_rng(2)
    anchors, orthogonal = np.linalg.qr(rng.normal(size=(3_000, 32, 2))).Q.transpose(
        2, 0, 1
    )
    neighbors = 0.95 * anchors + math.sqrt(1 - 0.95**2) * orthogonal
    lsh = HyperplaneLSH(0.95, miss_rate=0.01, bits=20, seed=0)
    keys = [
        np.array(lsh.key_lists(pa.array(vectors.tolist())).to_pylist())
        for vectors in (anchors, neighbors, orthogonal)
    ]
    assert (keys[0] == keys[1]).any(axis=1).mean() > 0.98
    assert (keys[0] == keys[2]).any(axis=1).mean() < 0.005


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    records = [(100 + i, vector) for i, vector in enumerate(invalid_vectors)]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _ in records]
    records += [
        (1, [1e300, 1e300]),
        (2, [1e-300, 1e-300]),
        (None, [2.0, 2.0]),
        (3, [1.0, 1.0, 0.0]),
        (4, [-1.0, -1.0]),
    ]
    expected += [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (None, 2, 1, False),
        (3, 0, 3, True),
        (4, 0, 4, True),
    ]
    embeddings_df = with_conflicting_columns(
        embeddings(spark, records + [(5, [0.0, 1.0])] * 2)
    )
    assert_rows(
        find_embedding_duplicates(embeddings_df), expected + [(5, 1, 5, True)] * 2
    )
