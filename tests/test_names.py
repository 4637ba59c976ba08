"""Tests for product name parsing and caching. All responses, including the corrupt ones, are synthetic."""

import json

import pytest

from starloom import schemas
from starloom.jobs import names as jobs
from starloom.operators import names
from starloom.operators.rankings import top_rated_games, top_reviewed_games
from starloom.sources.name_cache import NameCache, read_product_names
from starloom.sources.report_store import ReportNotStored, ReportStore
from tests.helpers import (
    Crash,
    assert_rows,
    crash_at_commit,
    make_df,
    make_prepared_reviews,
    make_response,
    review,
    rows,
    snapshot_files,
)

URL = names.URL_PREFIX
SPECIAL_CHARS_NAME = ' Añejo, "Uncut"\n限定版 '


def body(detail):
    return json.dumps({"result": {"detail": detail}})


def make_body_with_title(title):
    return body({"title": title})


def responses(spark, *records):
    return make_df(spark, schemas.PRODUCT_RESPONSE, records)


def test_each_response_type_maps_to_expected_name_and_status(spark, set_conf):
    set_conf("spark.sql.variant.allowDuplicateKeys", "false")
    connection_error = ("N/A - Error de conexión", "connection_error")
    unexpected_error = ("N/A - Error inesperado", "unexpected_error")
    no_details = ("N/A - Detalles no encontrados", "no_details")
    cases = [
        ({"error": "connection", "http_status": None}, connection_error),
        (
            {"error": "unexpected", "body": make_body_with_title("Ignored")},
            unexpected_error,
        ),
        ({"http_status": None}, unexpected_error),
        (
            {"http_status": 404, "body": make_body_with_title("Ignored")},
            ("N/A - Error 404", "http_error_404"),
        ),
        *(
            ({"body": text}, connection_error)
            for text in (
                None,
                "",
                "<html>",
                make_body_with_title("Cut")[:-1],
                make_body_with_title("Trailed") + "x",
            )
        ),
        *(
            ({"body": text}, unexpected_error)
            for text in ("null", "[]", '{"result": null}', '{"result": "{}"}')
        ),
        *(({"body": text}, no_details) for text in ("{}", '{"result": {}}')),
        *(
            ({"body": body(detail)}, no_details)
            for detail in (None, {}, [], "", 0, 0.0, False)
        ),
        *(
            ({"body": body(detail)}, unexpected_error)
            for detail in ("text", "{}", [1], 7, True, {"title": 7})
        ),
        (
            {"body": make_body_with_title(SPECIAL_CHARS_NAME)},
            (SPECIAL_CHARS_NAME, "success"),
        ),
        (
            {
                "body": '{"id": 1, "id": 2, "result": 7, '
                + make_body_with_title("Last")[1:]
            },
            ("Last", "success"),
        ),
        *(
            ({"body": make_body_with_title("Forged") + suffix}, connection_error)
            for suffix in (",null] junk", ',{"_mark":0}] junk')
        ),
        ({"body": make_body_with_title("null")}, ("null", "success")),
        (
            {"body": body({"title": 0, "title_excluding_variant_name": "Plain"})},
            ("Plain", "success"),
        ),
        (
            {"body": body({"title": "", "seller": {"title": "Shop"}})},
            ("N/A - Título no encontrado", "success"),
        ),
    ]
    responses_df = responses(
        spark,
        *(
            make_response(response_id, "007", **fields)
            for response_id, (fields, _) in enumerate(cases)
        )
    )
    parsed_df = names.parse_product_responses(responses_df, "link:").select(
        "response_id", "url", "product_name", "status"
    )
    assert_rows(
        parsed_df,
        [
            (response_id, "link:007", *expected)
            for response_id, (_, expected) in enumerate(cases)
        ],
    )


@pytest.mark.parametrize("layout", ["array", "lines"])
def test_names_are_imported_from_either_json_layout(spark, tmp_path, layout):
    expected = [
        ("007", SPECIAL_CHARS_NAME, "u", "success"),
        ("", "", "u", "no_details"),
    ]
    records = [
        dict(zip(names.NAME_COLUMNS, row))
        for row in [("007", "N/A", "u", "connection_error"), *expected]
    ]
    json_by_layout = {
        "array": json.dumps(records, indent=2, ensure_ascii=False),
        "lines": "\n".join(map(json.dumps, records)),
    }
    file = tmp_path / "old" / "names.json"
    file.parent.mkdir()
    file.write_text("\n" + json_by_layout[layout], encoding="utf-8")
    cache = NameCache(spark, str(tmp_path / "cache"))
    assert [jobs.import_names(cache, str(path)) for path in (file.parent, file)] == [
        2,
        0,
    ]
    assert_rows(read_product_names(spark, cache.path), expected)
    assert "Añejo" in "".join(
        part.read_text(encoding="utf-8")
        for part in (tmp_path / "cache").rglob("part-*")
    )


@pytest.fixture
def cache(spark, tmp_path):
    name_cache = NameCache(spark, str(tmp_path / "cache"))
    record = {
        "asin": "failed",
        "product_name": "N/A - Error 500",
        "url": "old",
        "status": "http_error_500",
    }
    name_cache.replace(make_df(spark, schemas.PRODUCT_NAME, [record]))
    return name_cache


@pytest.fixture
def reviews(spark):
    return make_prepared_reviews(
        spark,
        [review("failed")] * 4
        + [review("new")] * 3
        + [review("gone")] * 2
        + [review("unasked")],
    )


@pytest.fixture
def lookups(spark):
    return responses(
        spark,
        make_response(1, "failed", make_body_with_title("Earlier"), hours=1),
        make_response(2, "failed", make_body_with_title(SPECIAL_CHARS_NAME), hours=2),
        make_response(3, "failed", http_status=503, hours=3),
        make_response(5, "new", make_body_with_title("Tie winner"), hours=1),
        make_response(4, "new", make_body_with_title("Tie loser"), hours=1),
        make_response(7, "gone", make_body_with_title("Was there"), hours=1),
        make_response(6, "gone", http_status=404, hours=2),
        make_response(8, "unreviewed", make_body_with_title("Ignored")),
    )


EXPECTED_NAMES = [
    ("failed", "N/A - Error 500", "old", "http_error_500"),
    ("new", "Tie winner", URL + "new", "success"),
    ("gone", "N/A - Error 404", URL + "gone", "http_error_404"),
    ("unasked", None, URL + "unasked", "missing"),
]


def test_ranking_with_names_populates_cache_once(
    spark, tmp_path, cache, reviews, lookups
):
    store = ReportStore(spark, str(tmp_path / "reports"))
    with pytest.raises(ReportNotStored):
        jobs.get_ranking_with_names(store, "top_reviewed_games", cache, lookups)

    store.write("top_reviewed_games", top_reviewed_games(reviews))
    expected = [(rank, *row) for rank, row in enumerate(EXPECTED_NAMES, 1)]
    assert (
        rows(
            jobs.get_ranking_with_names(
                store, "top_reviewed_games", cache, lookups, limit=2
            )
        )
        == expected[:2]
    )
    assert (
        rows(jobs.get_ranking_with_names(store, "top_reviewed_games", cache, lookups))
        == expected
    )
    assert_rows(cache.read(), EXPECTED_NAMES[:3])

    files_before = snapshot_files(cache.path)
    assert (
        rows(
            jobs.get_ranking_with_names(
                store, "top_reviewed_games", cache, responses(spark)
            )
        )
        == expected
    )
    assert snapshot_files(cache.path) == files_before


def test_top_lists_handle_missing_reports_and_overlapping_products(
    spark, tmp_path, cache, reviews, lookups
):
    store = ReportStore(spark, str(tmp_path / "reports"))
    assert rows(jobs.get_top_lists_with_names(store, cache, lookups)) == []
    store.write("top_reviewed_games", top_reviewed_games(reviews))
    assert rows(jobs.get_top_lists_with_names(store, cache, lookups, limit=1)) == [
        ("top_reviewed", 1, *EXPECTED_NAMES[0])
    ]
    store.write("top_rated_games", top_rated_games(reviews, min_reviews=3))
    expected = [
        (name, rank, *EXPECTED_NAMES[rank - 1])
        for name in ("top_rated", "top_reviewed")
        for rank in (1, 2)
    ]
    assert (
        rows(jobs.get_top_lists_with_names(store, cache, lookups, limit=2)) == expected
    )
    assert_rows(cache.read(), EXPECTED_NAMES[:2])


def test_refresh_is_atomic_and_idempotent(cache, reviews, lookups):
    with crash_at_commit(1), pytest.raises(Crash):
        jobs.refresh_names(cache, reviews, lookups)
    assert_rows(cache.read(), EXPECTED_NAMES[:1])
    assert jobs.refresh_names(cache, reviews, lookups) == 2
    files_before = snapshot_files(cache.path)
    assert jobs.refresh_names(cache, reviews, lookups) == 0
    assert snapshot_files(cache.path) == files_before
    assert_rows(cache.read(), EXPECTED_NAMES[:3])


def test_retry_uses_latest_valid_title_and_is_idempotent(cache, lookups):
    with crash_at_commit(1), pytest.raises(Crash):
        jobs.retry_failed_names(cache, lookups)
    assert_rows(cache.read(), EXPECTED_NAMES[:1])
    assert jobs.retry_failed_names(cache, lookups) == 1
    files_before = snapshot_files(cache.path)
    assert jobs.retry_failed_names(cache, lookups) == 0
    assert snapshot_files(cache.path) == files_before
    assert rows(cache.read()) == [("failed", SPECIAL_CHARS_NAME, "old", "success")]


@pytest.mark.parametrize("title", [0, False, [], {}])
def test_repair_uses_fallback_when_title_is_falsy(spark, cache, title):
    response = make_response(
        1, "failed", body({"title": title, "title_excluding_variant_name": "Plain"})
    )
    assert rows(names.find_name_repairs(cache.read(), responses(spark, response))) == [
        ("failed", "Plain")
    ]


@pytest.mark.parametrize(
    ("layout", "path"), [("array", "old/names.json"), ("lines", "old")]
)
def test_plain_json_cache_is_usable_without_import(
    spark, tmp_path, reviews, lookups, layout, path
):
    cached_rows = [
        EXPECTED_NAMES[0],
        ("gone", "Stored name", "old", "success"),
        ("007", SPECIAL_CHARS_NAME, "old", "success"),
    ]
    records = [dict(zip(names.NAME_COLUMNS, row)) for row in cached_rows]
    json_by_layout = {
        "array": json.dumps(records, indent=2, ensure_ascii=False),
        "lines": "\n".join(map(json.dumps, records)),
    }
    (tmp_path / "old").mkdir()
    (tmp_path / "old/names.json").write_text(json_by_layout[layout], encoding="utf-8")
    store = ReportStore(spark, str(tmp_path / "reports"))
    store.write(
        "top_reviewed_games", top_reviewed_games(reviews.filter("asin <> 'new'"))
    )

    def run_cache_jobs():
        cache = NameCache(spark, str(tmp_path / path))
        assert (
            rows(jobs.get_top_lists_with_names(store, cache, lookups, limit=2))[1][2:]
            == cached_rows[1]
        )
        return jobs.refresh_names(cache, reviews, lookups), jobs.retry_failed_names(
            cache, lookups
        )

    assert run_cache_jobs() == (1, 1)
    files_before = snapshot_files(tmp_path)
    assert run_cache_jobs() == (0, 0) and snapshot_files(tmp_path) == files_before
    expected = [
        ("failed", SPECIAL_CHARS_NAME, "old", "success"),
        *cached_rows[1:],
        EXPECTED_NAMES[1],
    ]
    assert_rows(
        spark.read.schema(schemas.PRODUCT_NAME).json(str(tmp_path / path)), expected
    )


@pytest.mark.parametrize(
    "text",
    ['[\n {"asin": "A"},\n {"asin": ', '{"asin": "A"}\n{"asin"', "asin,name\nA,B"],
)
def test_invalid_json_cache_raises(spark, tmp_path, reviews, lookups, text):
    (tmp_path / "names.json").write_text(text)
    cache = NameCache(spark, str(tmp_path))
    for job, inputs in (
        (jobs.refresh_names, (reviews, lookups)),
        (jobs.retry_failed_names, (lookups,)),
    ):
        with pytest.raises(Exception, match="not valid JSON.*names.json"):
            job(cache, *inputs)
    assert list(snapshot_files(tmp_path)) == ["names.json"]
