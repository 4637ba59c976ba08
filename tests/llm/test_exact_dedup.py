import hashlib

from starloom.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.helpers import assert_rows
from tests.llm.corpus import (
    LONG_TEXT,
    collect_by_id,
    documents,
    with_conflicting_columns,
)


def test_hashes_full_text_only_when_length_and_prefix_match(spark):
    texts = [
        "alone with its length",
        "abcd one",
        "wxyz one",
        "Same text",
        "sAME TEXT",
        "same tale",
    ]
    actual = collect_by_id(
        find_exact_duplicates(documents(spark, enumerate(texts)), prefix_length=4),
        "keep_id",
        "digest",
    )
    digests = {
        text: hashlib.sha256(text.encode()).hexdigest()
        for text in ("same text", "same tale")
    }
    assert [actual[doc_id] for doc_id in range(3)] == [(0, None), (1, None), (2, None)]
    assert (actual[3], actual[4], actual[5]) == ((4, digests["same text"]),) * 2 + (
        (5, digests["same tale"]),
    )


def test_handles_edge_case_rows(spark):
    records = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "Été"),
        (5, "été"),
        (6, "ÉTé"),
        (7, "twice"),
        (7, "twice"),
    ]
    records += [
        (8, LONG_TEXT + "a"),
        (9, LONG_TEXT + "b"),
        (10, LONG_TEXT.upper() + "A"),
        (None, "no id"),
        (None, " "),
    ]
    docs_df = with_conflicting_columns(documents(spark, records))
    expected = [
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 2, True),
        (4, 6, 2, False),
        (5, 5, 1, True),
        (6, 6, 2, True),
    ]
    expected += [(7, 7, 2, True)] * 2 + [
        (8, 10, 2, False),
        (9, 9, 1, True),
        (10, 10, 2, True),
    ]
    assert_rows(
        find_exact_duplicates(docs_df).drop("digest"),
        expected + [(None, None, 1, True), (None, 3, 2, False)],
    )
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.select("doc_id"),
        [(doc_id,) for doc_id in (2, 3, 5, 6, 7, 9, 10, None, None)],
    )


def test_handles_skewed_duplicate_group(spark, set_conf, monkeypatch):
    monkeypatch.setattr("starloom.plans.skew.ROWS_PER_SLICE", 500)
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs_df = spark.range(6_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'copy', string(id)) AS text"
    )
    assert_rows(
        find_exact_duplicates(docs_df)
        .filter("group_size > 1")
        .groupBy("keep_id")
        .count(),
        [(5_997, 2_000)],
    )
