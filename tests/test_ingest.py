"""Tests for ingesting JSON exports. All input lines, including the corrupt ones, are synthetic."""

import gzip

import pytest

from starloom import schemas
from starloom.jobs.ingest import audit_lines, ingest_reviews
from starloom.operators.quality import infer_review_schema
from starloom.sources.published_table import PublishedTable
from starloom.sources.reviews import read_reviews
from tests.helpers import assert_rows, make_df, review, rows

OUTCOMES = {
    '{"asin": "", "overall": 10}': "kept",
    '\t{"overall": 5.0, "asin": 12, "helpful": "junk"} ': "kept",
    "": "blank",
    " \t ": "blank",
    "null": "malformed",
    '[{"asin": "A", "overall": 5}]': "malformed",
    '{"asin": "A", "overall": 5': "malformed",
    '{"asin": "A", "overall": 5},': "malformed",
    '{"asin": "A", "overall": 5}]': "malformed",
    '{"asin": "A", "overall": 5}, {"asin": "B", "overall": 5}': "malformed",
    '{"asin": "A", "overall": 5},null]} junk': "malformed",
    '{"asin": "A", "overall": 5},{"_mark":0}]} junk': "malformed",
    '{}],"elements":[{},{"asin": "A", "overall": 5}': "malformed",
    '{"asin": "A", "overall": NaN}': "malformed",
    '{"asin": "A", "overall": 5, "helpful": [1, tru], "verified": true}': "malformed",
    '{"Asin": "A", "overall": 5}': "no_asin",
    '{"asin": null}': "no_asin",
    '{"asin": "A", "overall": null}': "no_rating",
    '{"asin": "A", "overall": "5"}': "bad_rating",
    '{"asin": "A", "overall": "NaN"}': "bad_rating",
    '{"asin": "A", "overall": [5]}': "bad_rating",
}


def make_lines_df(spark, lines):
    records = [
        {"line_id": line_id, "file_name": "f", "raw_line": line}
        for line_id, line in enumerate(lines)
    ]
    return make_df(spark, schemas.REVIEW_LINE, records)


def test_audit_quarantines_every_rejected_line_unchanged(spark, tmp_path):
    counts_df = audit_lines(make_lines_df(spark, OUTCOMES), str(tmp_path))
    assert sum(row[2] for row in rows(counts_df)) == len(OUTCOMES)
    expected = [
        (line_id, "f", line, outcome)
        for line_id, (line, outcome) in enumerate(OUTCOMES.items())
        if outcome != "kept"
    ]
    assert_rows(PublishedTable(spark, tmp_path, schemas.REJECTED_LINE).read(), expected)


def test_type_mismatch_leaves_other_fields_intact(spark, tmp_path):
    line = (
        '{"helpful": [1, {"asin": "no"}], "asin": "\\u00d1 ", "verified": 1, "overall": 4, '
        '"unixReviewTime": 1.0, "vote": 12}'
    )
    (tmp_path / "lines.json").write_text(line)
    assert rows(read_reviews(spark, str(tmp_path))) == [
        ("Ñ ", None, 4.0, None, None, None, None, "12", None)
    ]


def test_ingest_reads_compressed_files_and_overwrites_table(spark, tmp_path):
    exports_dir = tmp_path / "exports"
    table_path = str(tmp_path / "table")
    exports_dir.mkdir()
    (exports_dir / "a.jsonl").write_text("\n".join(OUTCOMES))
    assert ingest_reviews(spark, str(exports_dir), table_path) == 2
    (exports_dir / "b.jsonl.gz").write_bytes(
        gzip.compress(b'{"asin": "007", "overall": 1}\r\n' * 2)
    )
    assert ingest_reviews(spark, exports_dir.as_uri(), table_path) == 4
    assert_rows(
        read_reviews(spark, table_path, "parquet").select("asin"),
        [("",), ("12",), ("007",), ("007",)],
    )


def test_read_reviews_supports_partitioned_parquet(spark, tmp_path):
    source_df = make_df(
        spark,
        schemas.REVIEW,
        [review("007", verified=True), review("008", verified=False)],
    )
    source_df.write.partitionBy("verified").parquet(str(tmp_path / "reviews"))
    result_df = read_reviews(spark, str(tmp_path / "reviews"), "parquet").select(
        "asin", "verified"
    )
    assert_rows(result_df, [("007", True), ("008", False)])
    with pytest.raises(ValueError, match="xml"):
        read_reviews(spark, str(tmp_path), "xml")


def test_read_reviews_supports_schema_inference(spark, tmp_path):
    (tmp_path / "lines.json").write_text(
        '{"asin": "A", "overall": 4.5, "image": ["x"]}'
    )
    inferred_df = read_reviews(spark, str(tmp_path), schema=None)
    assert inferred_df.dtypes == [
        ("asin", "string"),
        ("image", "array<string>"),
        ("overall", "double"),
    ]


def test_field_types_are_inferred_from_all_values(spark):
    lines = [
        '{"whole": 1, "mixed": 1, "fraction": 5, "power": 1e2, "flag": true, "list": [], "unset": null, "a.b": {}}',
        '{"whole": 99999999999999999999, "mixed": "1", "fraction": 5.0, "flag": null, "Whole": 10000000000000000000.0}',
        '[{"listed": 1}]',
        '{"cut": 1',
    ]
    expected = [
        ("whole", "long", 2),
        ("Whole", "double", 1),
        ("mixed", "string", 2),
        ("fraction", "double", 2),
        ("power", "double", 1),
        ("flag", "boolean", 1),
        ("list", "array", 1),
        ("unset", "string", 0),
        ("a.b", "struct", 1),
    ]
    assert_rows(infer_review_schema(make_lines_df(spark, lines)), expected)


def test_numbers_in_string_fields_keep_original_formatting(spark, tmp_path):
    json_literals = [
        "1.50",
        "1e2",
        "-0",
        "1E+999",
        "12",
        "true",
        '[1.50,"2.50",{"a\\"1":-1e1}]',
    ]
    expected = {value: value for value in json_literals} | {
        '"1.5"': "1.5",
        '"[2.50] ok"': "[2.50] ok",
    }
    lines = (
        f'{{"asin": {value}, "overall": 4.50, "vote": {value}}}' for value in expected
    )
    (tmp_path / "lines.json").write_text("\n".join(lines))
    result_df = read_reviews(spark, str(tmp_path)).select("asin", "overall", "vote")
    assert rows(result_df) == [(text, 4.5, text) for text in expected.values()]


def test_duplicate_key_uses_last_value_regardless_of_session_config(spark, set_conf):
    set_conf("spark.sql.variant.allowDuplicateKeys", "false")
    result_df = infer_review_schema(
        make_lines_df(spark, ['{"id": "text", "id": 2, "inner": {"a": 1, "a": 2}}'])
    )
    assert_rows(result_df, [("id", "long", 1), ("inner", "struct", 1)])
