import random

import pytest
from pyspark.sql.functions import array, col, explode, floor, format_string, lit

from starloom.operators import adjusted_ratings, affinity
from starloom.plans import overlap, skew
from tests import brute_force
from tests.helpers import (
    SECONDS_PER_DAY,
    assert_rows,
    make_prepared_reviews,
    review,
    rows,
    rows_shuffled_and_written,
)


@pytest.fixture(autouse=True)
def plans_for_large_data(monkeypatch, set_conf):
    """Disable automatic broadcast joins and lower the hot-key threshold so small inputs trigger skew handling."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 25)


@pytest.fixture
def small_tiles(monkeypatch):
    """Lower the tiling limits so the sets containing an element span several blocks and some groups exceed a tile."""
    monkeypatch.setattr(overlap, "GROUPS_PER_BLOCK", 12)
    monkeypatch.setattr(overlap, "MOST_IN_A_ROW", 14)


def random_reviews(seed, products, reviewers, count):
    """Generate long-tailed reviews, plus hub reviewers, near-duplicate accounts and edge-case rows."""
    rng = random.Random(seed)

    def make_review(product, reviewer, rating=None, day=None):
        timestamp = (
            rng.randrange(2) if day is None else day
        ) * SECONDS_PER_DAY + rng.randrange(SECONDS_PER_DAY)
        return review(
            f"p{product}",
            rating or rng.choice([1, 5, 5]),
            f"u{reviewer}",
            unixReviewTime=timestamp,
        )

    def sample_long_tail(size):
        return int(size * rng.random() ** 2.5)

    records = [
        make_review(sample_long_tail(products), sample_long_tail(reviewers))
        for _ in range(count)
    ]
    records += [
        make_review(product, f"-hub{hub}")
        for hub in range(seed)
        for product in range(products)
        if rng.random() < 0.7
    ]
    for account in range(12):
        records += [
            make_review(product, f"-copy{account}", 5, 0)
            for product in (0, 1, 2, sample_long_tail(products))
        ]
    records += [
        make_review(product, f"-twice{reviewer}", 1, day)
        for product in (3, 4)
        for day in (7, 8)
        for reviewer in range(2)
    ]
    records += [review("", 5, ""), review("p0", 5, "")]
    records += [review(None, 5, "u0"), review("p0", None, "u0"), review("p0", 5)]
    return records + rng.sample(records, 30)


@pytest.mark.parametrize(("seed", "ordinary", "places"), [(1, 4, 6), (3, 2, 1)])
def test_similar_products(spark, small_tiles, monkeypatch, seed, ordinary, places):
    # Rounding to one decimal place makes different reviewer counts tie, as they do with six at a very large scale.
    monkeypatch.setattr(affinity, "_SIMILARITY_PLACES", places)
    records = random_reviews(seed, products=150, reviewers=200, count=600)
    result_df = affinity.similar_products(
        make_prepared_reviews(spark, records), limit=3, ordinary=ordinary
    )
    assert_rows(result_df, brute_force.similar_products(records, 3, places))


@pytest.mark.parametrize(
    ("seed", "reviewers", "count"), [(0, 300, 900), (2, 3_000, 2_200)]
)
def test_product_families(spark, small_tiles, seed, reviewers, count):
    records = random_reviews(seed, products=120, reviewers=reviewers, count=count)
    expected = brute_force.product_families(records)
    assert {size == 1 for _, _, size in expected} == {True, False}
    assert_rows(
        affinity.find_product_families(
            make_prepared_reviews(spark, records), ordinary=3
        ),
        expected,
    )


def test_product_family_overlap_threshold_is_inclusive(spark):
    reviewer_counts = {"a": (3, 15), "b": (3, 15), "c": (2, 10), "d": (2, 11)}
    records = [
        review(asin, 5, f"shared{shared}-{i}" if i < shared else f"{asin}{i}")
        for asin, (shared, total) in reviewer_counts.items()
        for i in range(total)
    ]
    expected = [("a", "a", 2), ("b", "a", 2), ("c", "c", 1), ("d", "d", 1)]
    assert_rows(
        affinity.find_product_families(make_prepared_reviews(spark, records)), expected
    )


@pytest.mark.parametrize(("seed", "ordinary"), [(0, 2), (2, 3)])
def test_reviewer_rings(spark, small_tiles, seed, ordinary):
    records = random_reviews(seed, products=40, reviewers=150, count=900)
    result_df = affinity.reviewer_rings(
        make_prepared_reviews(spark, records), ordinary=ordinary
    )
    assert_rows(result_df, brute_force.reviewer_rings(records))


def test_ring_acts(spark, small_tiles):
    records = random_reviews(1, products=40, reviewers=150, count=900)
    assert_rows(
        affinity.ring_acts(make_prepared_reviews(spark, records), ordinary=3),
        brute_force.ring_acts(records),
    )


@pytest.mark.parametrize(
    "analysis", [affinity.similar_products, affinity.reviewer_rings]
)
def test_data_movement_scales_linearly_with_dense_overlaps(
    spark, monkeypatch, analysis
):
    """Each of 40 reviewers rates a random 20% of the products; for rings, reviewers and products are swapped."""
    monkeypatch.undo()
    high_cardinality_col, low_cardinality_col = (
        ("asin", "reviewerID")
        if analysis is affinity.similar_products
        else ("reviewerID", "asin")
    )

    def count_rows_moved(num_keys):
        pairs_df = spark.range(num_keys * 40).filter("pmod(hash(id), 5) = 0")
        columns = (
            f"string(id DIV 40) AS {high_cardinality_col}",
            f"string(id % 40) AS {low_cardinality_col}",
            "5D AS overall",
            "0L AS unixReviewTime",
        )
        return rows_shuffled_and_written(
            spark, lambda: analysis(pairs_df.selectExpr(*columns)).count()
        )

    assert count_rows_moved(2_000) < 2.3 * count_rows_moved(1_000)


def test_elements_shared_by_all_sets_form_one_block(spark):
    sets_df = spark.range(20_000).selectExpr(
        "id AS set", "explode(array(-1, -2, id)) AS element"
    )
    overlaps = overlap.SetOverlaps(sets_df, min_shared=2, lowest_tier_holders=16)
    assert [degree for _, _, degree in rows(overlaps.links())] == [19_999]
    assert overlaps.members.count() == 20_000


def test_large_ring_is_detected_without_enumerating_edges(spark):
    ring_size = 30_000
    account_id = col("id")
    products = array(lit("A"), lit("B"), lit("C"), floor(account_id / 2).cast("string"))
    reviews = spark.range(ring_size).select(
        format_string("u%05d", account_id).alias("reviewerID"),
        explode(products).alias("asin"),
        lit(5.0).alias("overall"),
        lit(0).alias("unixReviewTime"),
    )
    rings_df = (
        affinity.reviewer_rings(reviews)
        .groupBy("ring_id", "ring_size", "link_count")
        .count()
    )
    assert rows(rings_df) == [("u00000", ring_size, ring_size - 1, ring_size)]


@pytest.mark.parametrize("name", ["debiased_product_ratings", "trust_weighted_ratings"])
def test_adjusted_ratings_with_skewed_products_and_reviewers(spark, name):
    records = random_reviews(1, products=60, reviewers=80, count=500)
    assert_rows(
        getattr(adjusted_ratings, name)(make_prepared_reviews(spark, records)),
        getattr(brute_force, name)(records),
    )
