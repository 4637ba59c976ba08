import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col, xxhash64

from starloom.llm import buckets
from starloom.llm.simhash import (
    SimHashTableMasks,
    drop_near_duplicates,
    fingerprint_groups,
    simhash,
    simhash_groups,
)
from tests.helpers import assert_rows
from tests.llm.brute_force import min_reachable_nodes
from tests.llm.corpus import (
    LONG_TEXT,
    ODD_RECORDS,
    collect_by_id,
    documents,
    with_conflicting_columns,
)


def test_fingerprint_is_bitwise_majority_of_shingle_xxhash64(spark):
    texts = [text for _, text, *_ in ODD_RECORDS] + [
        "one",
        "One  TWO",
        "a b c d",
        "a b a b a b c",
    ]
    shingles = []
    for doc_id, text in enumerate(texts):
        words = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        shingles += [
            (doc_id, " ".join(words[start : start + 3]))
            for start in range(max(len(words) - 2, bool(words)))
        ]
    shingle_hashes = (
        documents(spark, shingles)
        .select("doc_id", xxhash64("text").alias("hash"))
        .toPandas()
    )
    actual = collect_by_id(
        documents(spark, enumerate(texts)).select(
            "doc_id", simhash(col("text")).alias("bits")
        ),
        "bits",
    )
    for doc_id in range(len(texts)):
        hashes = shingle_hashes["hash"][shingle_hashes.doc_id == doc_id].to_numpy()
        assert actual[doc_id] % 2**64 == sum(
            2**bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )


def test_table_masks_cover_all_differences_up_to_three_bits():
    table_masks = SimHashTableMasks(3)
    bit_flips = itertools.combinations_with_replacement(range(64), 3)
    differences = np.array(
        [sum({1 << bit for bit in bits}) for bits in bit_flips], np.uint64
    )
    matches_by_table = [
        np.all(
            [
                np.bitwise_count(differences & mask) <= max_bits
                for mask, max_bits in [(bucket_mask, 0), *chains]
            ],
            axis=0,
        )
        for bucket_mask, chains in zip(table_masks.bucket_masks, table_masks.chains)
    ]
    assert np.any(matches_by_table, axis=0).all()


@pytest.mark.parametrize("max_distance", [0, 3, 6])
def test_components_match_brute_force_when_buckets_are_tiled(
    spark, monkeypatch, max_distance
):
    monkeypatch.setattr(buckets, "LARGEST_BLOCK", 16)
    monkeypatch.setattr(buckets, "PAIRS_AT_ONCE", 100)
    rng = random.Random(max_distance)
    fingerprints = [rng.getrandbits(64) for _ in range(5)]
    for _ in range(500):
        flipped_bits = rng.sample(range(64), rng.randrange(max_distance + 3))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    pairs = itertools.combinations(range(len(fingerprints)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    df = spark.createDataFrame(
        [(n, bits - 2**63) for n, bits in enumerate(fingerprints)],
        "doc_id long, fingerprint long",
    )
    actual = collect_by_id(
        fingerprint_groups(df, max_distance=max_distance), "component_id"
    )
    assert actual == min_reachable_nodes(range(len(fingerprints)), edges)


def test_deduplication_handles_edge_case_rows(spark):
    df = with_conflicting_columns(
        documents(spark, [*ODD_RECORDS, (5, LONG_TEXT + " and a little more")])
    )
    groups_df = simhash_groups(df)
    assert groups_df.count() == df.count()
    assert collect_by_id(groups_df.where("NOT kept"), "component_id") == {
        9_002: 9_001,
        9_003: 9_001,
        9_004: 5,
    }
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert_rows(
        deduplicated_df.select("doc_id"),
        [(doc_id,) for doc_id in (5, 9_001, 9_005, 9_006, None, -9_007, 2**62)],
    )
