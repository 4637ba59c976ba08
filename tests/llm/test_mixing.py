import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starloom.llm import mixing
from starloom.llm.mixing import (
    LANDING_SIZE,
    apply_mix,
    fixed_weights,
    run_flight_phase,
    run_landing_phase,
    plan_mix,
    round_robin_weights,
)
from tests.helpers import assert_rows, rows
from tests.llm.corpus import (
    ODD_RECORDS,
    collect_by_id,
    documents,
    with_conflicting_columns,
)


@pytest.mark.parametrize("sizes", [np.arange(60, 0, -1) ** 2, np.full(60, 7)])
def test_flight_phase_preserves_totals_and_inclusion_probabilities(sizes):
    probabilities = np.linspace(0.1, 0.9, 60)
    samples = np.array(
        [
            run_flight_phase(probabilities, sizes, np.random.default_rng(seed))
            for seed in range(1_000)
        ]
    )
    np.testing.assert_allclose(samples.sum(axis=1), probabilities.sum())
    np.testing.assert_allclose(samples @ sizes, probabilities @ sizes)
    assert (samples % 1 > 0).sum(axis=1).max() <= LANDING_SIZE
    np.testing.assert_allclose(samples.mean(axis=0), probabilities, atol=0.06)


def test_landing_phase_picks_closest_rounding_that_preserves_count():
    rounded = run_landing_phase(
        np.array([1.0, 0.5, 0.5, 0.5, 0.5]),
        np.array([999, 100, 60, 30, 10]),
        np.random.default_rng(0),
    )
    assert rounded.tolist() in ([1, 1, 0, 0, 1], [1, 0, 1, 1, 0])


@pytest.mark.parametrize("chance", [0.1, 0.9])
def test_oversized_document_is_rounded_deterministically(chance):
    sizes = np.array([200] + [40] * 20)
    probabilities = mixing.round_oversized_documents(np.full(21, chance), sizes)
    assert probabilities[0] == round(chance) and probabilities @ sizes == pytest.approx(
        1_000 * chance
    )
    assert (probabilities[1:] == probabilities[1]).all()


def test_excess_budget_of_capped_sources_is_redistributed(spark):
    # Of the 1,500-word budget, "B" is capped at 200. Redistributing its excess raises "a" from 231
    # to its cap of 300, and the remainder is split 1:5.
    counts = {"B": 10, "a": 15, "é": 25, None: 50}
    sources = [source for source, count in counts.items() for _ in range(count)]
    df = documents(
        spark, [(n, "word " * 10, "en", source) for n, source in enumerate(sources)]
    )
    plan = plan_mix(df, round_robin_weights((5, 2, 1)), budget_share=1.5)
    expected = [
        ("B", 100, 200.0),
        ("a", 150, 300.0),
        ("é", 250, 1_000 / 6),
        (None, 500, 5_000 / 6),
    ]
    assert_rows(plan.select("source", "source_size", "target").distinct(), expected)
    assert all(
        abs(sampled_size - target) <= 5
        for target, sampled_size in rows(plan.groupBy("target").sum("taken"))
    )


def test_skewed_source_is_balanced_across_levels_and_plan_is_deterministic(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "BLOCK_SIZE", 100)
    columns = (
        "id AS doc_id",
        "'' AS text",
        "if(id % 3 = 0, 'hot', string(id % 5)) AS source",
    )
    df = spark.range(6_000).selectExpr(
        *columns, "bigint(pow(1 + pmod(hash(id), 50), 2)) AS tokens"
    )
    plans = [
        plan_mix(
            input_df,
            fixed_weights({"hot": 2}, default=1),
            budget_share=0.9,
            size=col("tokens"),
        )
        for input_df in (df, df.repartition(3))
    ]
    assert_rows(plans[0], rows(plans[1]))
    totals = (
        plans[0]
        .groupBy("target", "source_size")
        .agg(F.sum("taken"), F.sum("copies"), F.count("*"))
    )
    for target, source_size, sampled_size, copies, count in rows(totals):
        assert (
            sampled_size == pytest.approx(target, rel=1e-3)
            and abs(copies - count * target / source_size) < 1
        )


def test_mixing_handles_edge_case_rows(spark):
    df = with_conflicting_columns(documents(spark, ODD_RECORDS))
    plan = plan_mix(
        df, fixed_weights({"books": 0}, default=1), budget_share=10, max_repeats=3
    )
    assert plan.count() == len(ODD_RECORDS)
    actual = collect_by_id(plan, "size", "source_size", "copies")
    assert [actual[doc_id] for doc_id in (9_001, 9_002, 9_006)] == [
        (0, 80, 3),
        (0, 0, 0),
        (80, 80, 3),
    ]
    assert [actual[doc_id] for doc_id in (9_004, None, -9_007)] == [
        (90_000, 90_081, 3),
        (80, 90_081, 3),
        (6, 11, 0),
    ]
    mixed_df = apply_mix(df, plan)
    assert mixed_df.columns == df.columns
    assert collect_by_id(
        mixed_df.groupBy("doc_id").agg(F.count("*").alias("n")), "n"
    ) == {n: 3 for n in actual if actual[n][2]}
