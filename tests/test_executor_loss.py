"""Check that multi-step analyses return the same result if shuffle output and cached blocks are lost between steps."""

import pytest

from starloom.operators import adjusted_ratings, affinity, rankings
from starloom.plans import scratch
from tests.helpers import assert_rows, make_prepared_reviews, rows
from tests.odd_tables import make_edge_case_records


def lose_shuffle_files_and_cached_blocks(spark):
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in java_context.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    ("analysis", "options"),
    [
        (rankings.weighted_product_ranking, {}),
        (adjusted_ratings.trust_weighted_ratings, {"iterations": 4}),
        (affinity.reviewer_rings, {"min_products": 2}),
    ],
    ids=["ranks", "iteration", "components"],
)
def test_result_is_unchanged_after_executor_loss(spark, monkeypatch, analysis, options):
    reviews = make_prepared_reviews(spark, make_edge_case_records()["reviews"])
    expected = rows(analysis(reviews, **options))
    original_store = scratch._stored

    def store_and_simulate_executor_loss(df, path):
        stored_df = original_store(df, path)
        lose_shuffle_files_and_cached_blocks(spark)
        return stored_df

    monkeypatch.setattr(scratch, "_stored", store_and_simulate_executor_loss)
    assert expected
    assert_rows(analysis(reviews, **options), expected)
