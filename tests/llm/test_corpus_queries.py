"""Tests for the built-in corpus queries and the pipeline on sample, edge-case and empty tables."""

import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow.parquet as pq
import pytest
import sentencepiece

import corpus_pipeline
from starloom.llm import queries
from starloom.llm.vocabularies import vocabulary_path
from starloom.plans.scratch import materialize
from tests.helpers import assert_rows
from tests.llm.corpus import (
    LONG_TEXT,
    ODD_RECORDS,
    documents,
    generate_prose,
    with_conflicting_columns,
)

LEADING_COLUMNS = {
    corpus_pipeline.run: "doc_id bigint, piece_ids array<int>, n_pieces bigint, round_trip boolean",
    queries.exact_dedup: "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string",
    queries.source_mix: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    queries.quality_scores: "doc_id bigint, score double, kept boolean",
    queries.document_languages: "doc_id bigint, held_out boolean, lang_pred string, score double",
    queries.toxicity_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.piece_encoding: "doc_id bigint, piece_ids array<int>, n_pieces bigint, round_trip boolean",
    queries.simhash_dedup: "doc_id bigint, fingerprint string, component_id bigint",
    queries.url_verdicts: "page_id bigint, host string, path string, rule string, verdict string",
    queries.token_counts: "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean",
    queries.embedding_dedup: "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
}


def submit_all_queries(spark, folder):
    def run_query(query):
        result_df = query(spark, str(folder))
        assert ", ".join(map(" ".join, result_df.dtypes)).startswith(
            LEADING_COLUMNS[query]
        )
        return (
            result_df.toArrow().to_pandas().set_index(result_df.columns[0]).sort_index()
        )

    with ThreadPoolExecutor(4) as pool:
        return {query: pool.submit(run_query, query) for query in LEADING_COLUMNS}


@pytest.fixture(scope="module")
def result_of(spark, data_dir):
    futures = submit_all_queries(spark, data_dir)
    return lambda query: futures[query].result()


@pytest.fixture(scope="module")
def given(data_dir):
    docs, labels = (
        pq.read_table(f"{data_dir}/{name}.parquet").to_pandas()
        for name in ("documents", "labels")
    )
    return docs.merge(labels, how="left").set_index("doc_id").sort_index()


def test_empty_tables_return_empty_results(spark, data_dir, tmp_path):
    for name in ("documents", "labels", "pages", "embeddings"):
        pq.write_table(
            pq.read_table(f"{data_dir}/{name}.parquet").slice(0, 0),
            tmp_path / f"{name}.parquet",
        )
    assert all(
        future.result().empty for future in submit_all_queries(spark, tmp_path).values()
    )


def test_exact_dedup_matches_reference_sql(result_of, data_dir):
    with duckdb.connect() as connection:
        connection.register("documents", pq.read_table(f"{data_dir}/documents.parquet"))
        expected = connection.sql(queries.EXACT_DEDUP_SQL).fetchall()
    assert_rows(list(result_of(queries.exact_dedup).itertuples(name=None)), expected)


def test_exact_duplicates_share_simhash_component(result_of, given):
    groups = result_of(queries.simhash_dedup)
    assert groups.fingerprint.str.fullmatch("[0-9a-f]{16}").all()
    assert (groups.component_id.groupby(given.text).nunique() == 1).all()


def test_source_mix_meets_targets_within_tolerance(result_of):
    plan = result_of(queries.source_mix)
    sources = plan.groupby("source").agg({"target": "max", "taken": "sum"})
    assert sources.target.sum() == pytest.approx(1.5 * plan["size"].sum())
    assert (sources.taken / sources.target).between(0.98, 1.02).all() and (
        plan.taken <= 2 * plan["size"]
    ).all()


def test_quality_filter_agrees_with_unseen_labels(result_of, given):
    is_kept = result_of(queries.quality_scores).kept
    assert (
        is_kept[given.quality == 1].mean() > 0.99
        and is_kept[given.quality == 0].mean() < 0.05
    )


def test_language_accuracy_on_held_out_documents(result_of, given):
    predictions = result_of(queries.document_languages)
    assert predictions.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in given.index
    ]
    assert (predictions.lang_pred == given.lang)[predictions.held_out].mean() > 0.98


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    result_of, given
):
    predictions = result_of(queries.toxicity_scores)
    assert predictions.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in given.index
    ]
    positive_rates = (
        predictions.predicted[predictions.held_out].groupby(given.toxic).mean()
    )
    assert positive_rates[1] >= 0.6 and positive_rates[0] <= 0.05


def test_piece_ids_and_token_counts_match_sentencepiece(result_of, given):
    expected = sentencepiece.SentencePieceProcessor(
        model_file=vocabulary_path()
    ).encode(given.text.tolist())
    pieces = result_of(queries.piece_encoding)
    counts = result_of(queries.token_counts)
    assert list(map(list, pieces.piece_ids)) == expected and pieces.round_trip.all()
    assert list(zip(counts.n_tokens, counts.over_limit)) == [
        (len(ids), len(ids) > 4_096) for ids in expected
    ]


def test_pipeline_encodes_only_high_quality_deduplicated_documents(result_of, given):
    encoded = result_of(corpus_pipeline.run)
    selected_docs = given.loc[encoded.index.unique()]
    assert selected_docs.text.is_unique and (selected_docs.quality == 0).mean() < 0.005
    assert encoded.round_trip.all() and set(encoded.index.value_counts()) == {1, 2}


def test_each_pipeline_stage_handles_edge_case_rows(spark):
    records = [
        (doc_id, generate_prose(doc_id), "en", f"source {doc_id % 3}")
        for doc_id in range(1, 61)
    ]
    # Synthetic low-quality all-caps texts, an exact duplicate of document 1 and a near-duplicate of the long text.
    records += [
        (100 + i, generate_prose(i).upper().replace(" ", "!! ")) for i in range(10)
    ]
    records += [(200, generate_prose(1).lower()), (9_100, LONG_TEXT + " Bado kale.")]
    docs_df = input_df = with_conflicting_columns(
        documents(spark, records + ODD_RECORDS)
    )
    id_counts_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, ""), name)
        id_counts_by_stage.append(
            Counter(row[0] for row in docs_df.select("doc_id").collect())
        )
    filtered, exact_deduped, near_deduped, mixed, encoded = id_counts_by_stage
    assert {*range(1, 61), None} <= set(filtered) and not {
        *range(100, 110),
        9_001,
        9_002,
        9_003,
    } & set(filtered)
    assert (filtered - exact_deduped, exact_deduped - near_deduped) == (
        {1: 1, 9_006: 1},
        {9_100: 1},
    )
    assert (
        set(mixed) <= set(near_deduped)
        and max(mixed.values()) == 2
        and encoded == mixed
    )
