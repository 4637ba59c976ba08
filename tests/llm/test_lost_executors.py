"""Corpus operators return the same result when executors lose shuffle files and cached blocks between steps."""

import pytest

from starloom.llm.queries import standard_mix
from starloom.llm.simhash import simhash_groups
from starloom.plans import scratch
from tests.helpers import assert_rows, rows
from tests.llm.corpus import documents, generate_prose
from tests.test_executor_loss import lose_shuffle_files_and_cached_blocks


@pytest.mark.parametrize("operator", [simhash_groups, standard_mix])
def test_result_is_unchanged_after_executor_loss(spark, monkeypatch, operator):
    docs_df = documents(
        spark,
        [
            (
                n,
                generate_prose(n % 40, 300) + generate_prose(n, 3),
                "en",
                f"source {n % 3}",
            )
            for n in range(120)
        ],
    )
    expected = rows(operator(docs_df))
    original_store = scratch._stored

    def store_and_simulate_executor_loss(df, path):
        stored_df = original_store(df, path)
        lose_shuffle_files_and_cached_blocks(spark)
        return stored_df

    monkeypatch.setattr(scratch, "_stored", store_and_simulate_executor_loss)
    assert_rows(operator(docs_df), expected)
