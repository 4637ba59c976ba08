"""Tests for scale-critical query plans: correctness against reference implementations, and work distribution."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    concat_ws,
    count_distinct,
    desc,
    grouping,
    spark_partition_id,
    when,
)

from starloom.operators.platforms import CUBE_DIMENSIONS, rating_cube
from starloom.plans import ranking, skew
from starloom.plans.components import connected_components
from starloom.plans.quantiles import QUARTILES, histogram_quantiles
from starloom.plans.ranking import rank_all, top_n, top_per_group
from starloom.queries.index import all_queries
from tests.brute_force import components
from tests.helpers import (
    assert_rows,
    min_sort_tasks,
    final_plan,
    max_operator_output_rows,
    rows,
)


@pytest.fixture
def skewed(spark, set_conf, monkeypatch):
    """Return a skewed fact table (one third exact duplicates, one third null keys) and a lookup table of even keys."""
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 50)
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    row_id = col("id")
    join_key = when(row_id % 3 == 0, 0).when(row_id % 3 == 1, row_id)
    facts_df = spark.range(6_000, numPartitions=40).select(
        join_key.alias("key"), when(row_id % 3 > 0, row_id).alias("fact")
    )
    return facts_df, spark.range(0, 6_000, 2).select(
        row_id.alias("key"), (row_id + 1).alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_builtin_join(skewed, how):
    facts_df, lookup_df = skewed
    assert_rows(
        skew.skew_aware_join(facts_df, lookup_df, ["key"], how),
        rows(facts_df.join(lookup_df, "key", how)),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_can_exceed_session_shuffle_partitions(skewed, how):
    facts_df, lookup_df = skewed
    joined_df = skew.skew_aware_join(
        facts_df, lookup_df, ["key"], how, min_partitions=19
    )
    assert min_sort_tasks(joined_df) == 19
    assert_rows(joined_df, rows(facts_df.join(lookup_df, "key", how)))


def test_skew_aware_join_balances_duplicates_and_null_keys(skewed):
    facts_df, lookup_df = skewed

    def get_max_partition_rows(joined_df):
        partition_counts_df = (
            joined_df.withColumn("task", spark_partition_id()).groupBy("task").count()
        )
        return max(count for _, count in rows(partition_counts_df))

    assert get_max_partition_rows(facts_df.join(lookup_df, "key", "left")) > 2_000
    assert (
        get_max_partition_rows(
            skew.skew_aware_join(facts_df, lookup_df, ["key"], "left")
        )
        < 1_400
    )


def test_skew_aware_join_broadcasts_only_tables_within_threshold(skewed, set_conf):
    facts_df, lookup_df = skewed
    set_conf("spark.sql.autoBroadcastJoinThreshold", "1MB")
    assert "hashpartitioning" not in final_plan(
        skew.skew_aware_join(facts_df, lookup_df, ["key"])
    )
    set_conf("spark.sql.autoBroadcastJoinThreshold", "1KB")
    assert "hashpartitioning" not in final_plan(
        skew.skew_aware_join(facts_df.limit(5), lookup_df, ["key"])
    )
    assert "SortMergeJoin" in final_plan(
        skew.skew_aware_join(facts_df, lookup_df, ["key"])
    )


def test_hot_keys_beyond_broadcast_limit_are_still_joined(skewed, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 1)
    facts_df, lookup_df = skewed
    assert skew.find_hot_keys(facts_df, ["key"]).count() == 1
    assert_rows(
        skew.skew_aware_join(facts_df, lookup_df, ["key"], "left"),
        rows(facts_df.join(lookup_df, "key", "left")),
    )


def test_drop_local_duplicates_keeps_one_row_per_id_per_partition(spark):
    input_df = spark.range(3_000, numPartitions=2).selectExpr(
        "if(id % 3 = 0, 0, id) AS id"
    )
    assert_rows(
        skew.drop_local_duplicates(input_df, "id"),
        [(0,), (0,)] + [(n,) for n in range(3_000) if n % 3],
    )


def test_drop_local_duplicates_sends_only_ids_to_python(spark, capsys):
    texts_df = spark.range(6, numPartitions=1).selectExpr(
        "id DIV 3 AS id", "concat('text ', id DIV 3) AS body"
    )
    deduplicated_df = skew.drop_local_duplicates(texts_df, "id")
    deduplicated_df.explain()
    (udf_node,) = (
        line
        for line in capsys.readouterr().out.splitlines()
        if "Python" in line and "Arrow" in line
    )
    assert "body" not in udf_node
    assert_rows(deduplicated_df, [(0, "text 0"), (1, "text 1")])


@pytest.mark.parametrize("limit", [3, 1_500])
def test_top_per_group(spark, limit):
    input_df = spark.range(4_000, numPartitions=2).withColumn("group", col("id") < 2)
    expected = [(3_999 - i, False, i + 1) for i in range(limit)] + [
        (1, True, 1),
        (0, True, 2),
    ]
    assert_rows(top_per_group(input_df, ["group"], [desc("id")], limit), expected)


def test_top_n_uses_two_stage_merge_for_large_input(spark, monkeypatch):
    monkeypatch.setattr(ranking, "ONE_MERGE_BYTES", 1_000)
    monkeypatch.setattr(skew, "MERGE_GROUPS", 3)
    top_df = top_n(
        spark.range(1_000, numPartitions=20), [(col("id") % 100).desc(), asc("id")], 3
    )
    assert rows(top_df) == [(99,), (199,), (299,)]
    assert "WindowGroupLimit" in final_plan(top_df)


def test_ranks_are_consecutive_across_range_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ranked_df = rank_all(spark.range(1_000).repartition(5), [desc("id")])
    assert len(ranked_df.inputFiles()) == 8
    assert_rows(ranked_df, [(n, 1_000 - n) for n in range(1_000)])


def test_histogram_quantiles_match_exact_quantiles(spark):
    rng = random.Random(1)
    groups = {
        size: [rng.choice([-1.0, 1.0, 2.5, 4.0, 5.0, 5.0]) for _ in range(size)]
        for size in range(1, 40)
    }
    values_df = spark.createDataFrame(
        [(size, v) for size, group in groups.items() for v in group],
        "size int, v double",
    )
    result_df = histogram_quantiles(
        values_df.groupBy("size", "v").count(), ["size"], "v", QUARTILES
    )
    assert_rows(
        result_df,
        [
            (size, *np.quantile(group, [0.25, 0.5, 0.75]).tolist())
            for size, group in groups.items()
        ],
    )


def test_connected_components_of_graph_spanning_multiple_tasks(spark):
    rng = random.Random(2)
    path = rng.sample([f"p{n}" for n in range(300)], 300)
    edges = list(zip(path, path[1:]))
    edges += [("hub", f"leaf{n}") for n in range(200)]
    edges += [(f"r{rng.randrange(300)}", f"r{rng.randrange(300)}") for _ in range(150)]
    edges += [("😀", "ｚ"), ("ｚ", "😀"), ("", " "), ("loop", "loop")]
    result_df = connected_components(
        spark.createDataFrame(edges, "a string, b string"), edges_per_task=60
    )
    assert_rows(
        result_df,
        [
            (node, min(nodes), len(nodes))
            for nodes in components(edges)
            for node in nodes
        ],
    )


@pytest.fixture
def reviews_and_catalog(spark):
    """Return synthetic reviews (duplicates, nulls in every dimension, a third from one reviewer) and a catalog."""
    rng = random.Random(3)
    reviewers = ["busy"] * 300 + [None] * 50 + ["", *(f"u{n}" for n in range(550))]
    column_values = (
        "ABCDEF",
        reviewers,
        (1.0, 3.5, 5.0),
        (None, 2016, 2017, 2018),
        (None, False, True),
    )
    records = [tuple(map(rng.choice, column_values)) for _ in range(2_000)]
    schema = (
        "asin string, reviewerID string, overall double, year int, verified boolean"
    )
    catalog = spark.createDataFrame(
        list(zip("ABCDE", ("PC", "PC", "pc", "", None))), "asin string, platform string"
    )
    return spark.createDataFrame(records + records[:100], schema), catalog


def test_rating_cube_matches_builtin_cube(reviews_and_catalog):
    reviews, catalog = reviews_and_catalog
    grouping_set = concat_ws(
        ",", *(when(grouping(name) == 0, name) for name in CUBE_DIMENSIONS)
    )
    grouped_by = when(grouping_set == "", "all").otherwise(grouping_set)
    expected_df = (
        reviews.join(catalog, "asin", "left")
        .cube(*CUBE_DIMENSIONS)
        .agg(grouped_by, F.count("*"), count_distinct("reviewerID"), avg("overall"))
    )
    assert_rows(
        rating_cube(reviews, catalog),
        [(row[3], *row[:3], *row[4:]) for row in rows(expected_df)],
    )


def test_rating_cube_avoids_row_explosion(reviews_and_catalog):
    reviews, catalog = reviews_and_catalog
    assert max_operator_output_rows(rating_cube(reviews, catalog)) == reviews.count()


def test_rating_cube_scales_sort_tasks_beyond_session_shuffle_partitions(
    spark, set_conf
):
    set_conf("spark.sql.shuffle.partitions", "2")
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    columns = (
        "id % 100 AS asin",
        "id % 999 AS reviewerID",
        "4D AS overall",
        "2018 AS year",
        "true AS verified",
    )
    catalog = spark.range(100).selectExpr("id AS asin", "'PC' AS platform")
    cube_df = rating_cube(spark.range(1_900_000).selectExpr(*columns), catalog)
    assert min_sort_tasks(cube_df) == 4
    assert [row[4:] for row in cube_df.collect()] == [(1_900_000, 999, 4.0)] * 8


def get_query_plan(spark, data_dir, name):
    return final_plan(all_queries()[name](spark, data_dir))


@pytest.mark.parametrize(
    "name",
    ["top_rated_games", "top_reviewers", "rating_outliers", "helpful_votes_analysis"],
)
def test_rankings_prune_scan_and_avoid_global_sort(spark, data_dir, name):
    plan = get_query_plan(spark, data_dir, name)
    assert (
        "TakeOrderedAndProject" in plan
        and "IsNotNull(asin), IsNotNull(overall)" in plan
    )
    assert not any(
        unwanted in plan for unwanted in ("rangepartitioning", "reviewText", "Python")
    )


@pytest.mark.parametrize(
    "name", ["top_games_per_year", "phrase_frequency", "most_helpful_per_product"]
)
def test_group_limit_is_applied_before_shuffle(spark, data_dir, name):
    assert any(
        "WindowGroupLimit" in line and "Partial" in line
        for line in get_query_plan(spark, data_dir, name).splitlines()
    )


@pytest.mark.parametrize(
    "name", ["word_polarity", "review_quality_profile", "approx_frequent_words"]
)
def test_review_text_is_scanned_once(spark, data_dir, name):
    plan = get_query_plan(spark, data_dir, name)
    assert (
        sum("FileScan" in line and "reviewText" in line for line in plan.splitlines())
        == 1
    )
    assert "Cartesian" not in plan and "NestedLoop" not in plan


@pytest.mark.parametrize("name", ["rating_quartiles", "ranking_movement"])
def test_reused_aggregate_is_computed_once(spark, data_dir, name):
    scans = [
        line
        for line in get_query_plan(spark, data_dir, name).splitlines()
        if "FileScan" in line
    ]
    assert sum("delivery_id" not in scan for scan in scans) == 1


def test_missing_product_names_aggregates_before_join(spark, data_dir):
    plan = get_query_plan(spark, data_dir, "missing_product_names")
    assert plan.index("Join") < plan.index("HashAggregate")
