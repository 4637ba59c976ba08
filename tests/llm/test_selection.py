import pytest
from pyspark.sql.functions import col, lit

from starloom.llm import selection
from starloom.llm.selection import filter_by_decisions, sample_training_examples
from tests.helpers import assert_rows, final_plan, rows
from tests.llm.corpus import documents, with_conflicting_columns


@pytest.mark.parametrize("kind", ["long", "string"])
def test_filter_resolves_bitmap_collisions(spark, monkeypatch, kind):
    monkeypatch.setattr(selection, "SLOTS", 3)
    df = spark.range(-300, 300).select(
        col("id").cast(kind).alias("doc_id"), lit("same").alias("text")
    )
    df = with_conflicting_columns(df)
    filtered_df = filter_by_decisions(df, df, col("doc_id").cast("long") % 7 == 0)
    assert filtered_df.columns == df.columns
    assert sorted(int(row[0]) for row in rows(filtered_df)) == [
        doc_id for doc_id in range(-300, 300) if doc_id % 7 == 0
    ]


def test_rows_with_same_id_get_same_decision(spark):
    df = documents(
        spark,
        [
            (1, "a"),
            (1, "a"),
            (1, "b"),
            (None, "a"),
            (None, "c"),
            (0, "d"),
            (2, "d"),
            (2, "d"),
        ],
    )
    filtered_df = filter_by_decisions(df, df, col("text") == "a").select(
        "doc_id", "text"
    )
    assert_rows(filtered_df, [(1, "a"), (1, "b"), (None, "a"), (None, "c")])


def test_filter_scans_once_without_shuffle_for_typical_ids(spark, data_dir):
    df = spark.read.parquet(f"{data_dir}/documents.parquet")
    plan = final_plan(filter_by_decisions(df, df, col("doc_id") % 3 == 0))
    assert (
        "hashpartitioning" not in plan and plan.count("ReadSchema: struct<doc_id") == 1
    )


def test_sample_is_bounded_and_ignores_row_order_and_duplicates(spark):
    df = spark.range(500).select(
        (col("id") % 100 == 0).alias("rare"), col("id").cast("string").alias("text")
    )
    sample_df = sample_training_examples(df, 20, ["rare"])
    assert_rows(sample_df.groupBy("rare").count(), [(False, 20), (True, 5)])
    assert_rows(
        sample_training_examples(df.union(df).repartition(5), 20, ["rare"]),
        rows(sample_df),
    )
    assert sample_training_examples(df, 30).count() == 30
