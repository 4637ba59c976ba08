import csv
import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from starloom.files import Location
from starloom.plans.merges import SumMerge, LatestVersionMerge
from starloom.plans.scratch import materialize, materialized, create_scratch_folder
from starloom.reports import PRODUCT_SCORES_SCHEMA, REPORTS
from starloom.sources.formats import FORMATS
from starloom.sources.published_table import PublishedTable
from starloom.sources.report_store import ReportNotStored, ReportStore
from starloom.sources.stored_table import KeyedTable, StoredTable
from tests.helpers import (
    Crash,
    assert_rows,
    crash_at_commit,
    final_plan,
    rows,
    snapshot_files,
)

EDGE_CASE_IDS = ["007", " padded ", "", None, "null", "NaN", "\\N", 'a,"b"']
EDGE_CASE_IDS += ["a\nb", "a\r\nb", "\r", "#c", "ñ😀", "\\", '""', " "]
COUNTS_SCHEMA = "key string, count bigint"


def make_reviewer_ranking(spark, reviewer_ids):
    ranking = [
        (reviewer, 100 - rank, 0.1 + 0.2) for rank, reviewer in enumerate(reviewer_ids)
    ]
    return ranking, spark.createDataFrame(
        ranking[::-1], REPORTS["top_reviewers"].schema
    )


@pytest.mark.parametrize("format_name", FORMATS)
def test_report_round_trip_preserves_values(spark, tmp_path, format_name):
    store = ReportStore(spark, str(tmp_path), FORMATS[format_name])
    ranking, report_df = make_reviewer_ranking(spark, EDGE_CASE_IDS)
    store.write("top_reviewers", report_df)
    assert rows(store.read("top_reviewers")) == ranking


def test_csv_round_trip_preserves_arbitrary_strings(spark, tmp_path):
    rng = random.Random(8)
    alphabet = [
        *map(chr, range(36)),
        ",",
        "\\",
        "'",
        "a",
        "\x7f",
        "\x85",
        "\u2028",
        "\ufeff",
        "😀",
    ]
    records = [
        ("".join(rng.choices(alphabet, k=rng.randrange(5))), i) for i in range(5_000)
    ]
    table = StoredTable(spark, tmp_path, COUNTS_SCHEMA, FORMATS["csv"])
    table.replace(spark.createDataFrame(records, COUNTS_SCHEMA))
    assert_rows(table.read(), records)


def test_report_is_written_as_single_sorted_standard_csv(spark, tmp_path):
    ReportStore(spark, str(tmp_path)).write(
        "top_reviewers", make_reviewer_ranking(spark, EDGE_CASE_IDS)[1]
    )
    assert [path.name for path in tmp_path.iterdir() if path.suffix != ".crc"] == [
        "top_reviewers.csv"
    ]
    with open(tmp_path / "top_reviewers.csv", newline="", encoding="utf-8") as file:
        assert [row["reviewerID"] for row in csv.DictReader(file)] == [
            value or "" for value in EDGE_CASE_IDS
        ]


def test_read_report_validates_arguments_and_applies_limit(spark, tmp_path):
    store = ReportStore(spark, str(tmp_path))
    with pytest.raises(ReportNotStored, match="top_reviewers"):
        store.read("top_reviewers")
    with pytest.raises(ValueError, match="no report"):
        store.read("../elsewhere")

    ranking, report_df = make_reviewer_ranking(spark, ["a", "b", "c"])
    store.write("top_reviewers", report_df)
    assert store.names() == ["top_reviewers"]
    for limit in (0, 1, 2, 10):
        assert rows(store.read("top_reviewers", limit)) == ranking[:limit]
    with pytest.raises(ValueError, match="negative"):
        store.read("top_reviewers", -1)

    store.write("top_reviewers", report_df.limit(0))
    assert rows(store.read("top_reviewers", 1)) == []
    assert (
        tmp_path / "top_reviewers.csv"
    ).read_text() == "reviewerID,review_count,avg_rating_given\n"


def test_write_report_does_not_overwrite_directory(spark, tmp_path):
    (tmp_path / "top_reviewers.csv").mkdir()
    with pytest.raises(IsADirectoryError):
        ReportStore(spark, str(tmp_path)).write(
            "top_reviewers", make_reviewer_ranking(spark, ["a"])[1]
        )
    assert [path.name for path in tmp_path.rglob("*")] == ["top_reviewers.csv"]


def test_publish_overwrites_target_when_plain_rename_fails(spark, tmp_path):
    staged = Location(spark, tmp_path / "draft")
    target = Location(spark, tmp_path / "target")
    staged.create(b"new")
    target.create(b"earlier")
    staged._fs = SimpleNamespace(
        rename=lambda *paths: False,
        getUri=staged._fs.getUri,
        getConf=staged._fs.getConf,
    )
    staged.publish_as(target)
    assert (Location(spark, tmp_path).names(), target.read_bytes()) == (
        ["target"],
        b"new",
    )


def test_product_scores_fall_back_to_top_reviewed_games(spark, tmp_path):
    store = ReportStore(spark, str(tmp_path))
    with pytest.raises(ReportNotStored, match="neither"):
        store.read_product_scores()
    store.write(
        "top_reviewed_games",
        spark.createDataFrame([("007", 3, 4.33)], REPORTS["top_reviewed_games"].schema),
    )
    assert rows(store.read_product_scores()) == [("007", 3, 4.33)]
    store.score_table.replace(
        spark.createDataFrame([("", 1.0, 1), ("007", 13 / 3, 3)], PRODUCT_SCORES_SCHEMA)
    )
    assert rows(store.read_product_scores()) == [("007", 13 / 3, 3), ("", 1.0, 1)]


def make_counts_df(spark, **counts):
    return spark.createDataFrame(list(counts.items()), COUNTS_SCHEMA).coalesce(1)


def test_interrupted_write_preserves_previous_data(spark, tmp_path):
    table = StoredTable(spark, tmp_path, COUNTS_SCHEMA)
    assert not table.exists() and rows(table.read()) == []
    table.replace(make_counts_df(spark, a=1))
    for write in (table.replace, table.append):
        with crash_at_commit(1), pytest.raises(Crash):
            write(make_counts_df(spark, b=2), "batch")
        assert rows(table.read()) == [("a", 1)]
    assert table.append(make_counts_df(spark, b=2), "batch")
    assert_rows(table.read(), [("a", 1), ("b", 2)])


def test_replace_preserves_existing_files_and_reader_snapshots(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not part of the table")
    table = StoredTable(spark, tmp_path, COUNTS_SCHEMA)
    table.replace(make_counts_df(spark, a=1))
    snapshot_df = table.read()
    files_before = snapshot_files(tmp_path)
    table.replace(snapshot_df.selectExpr("key", "count + 1 AS count"))
    assert (rows(snapshot_df), rows(table.read())) == ([("a", 1)], [("a", 2)])
    assert files_before.items() <= snapshot_files(tmp_path).items()
    assert rows(spark.read.parquet(*table.superseded_folders())) == [("a", 1)]


def test_batch_labels_are_validated_and_retained_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, COUNTS_SCHEMA, ["key"], SumMerge(), max_parts=3)
    for batch_id in range(4):
        assert table.upsert(
            make_counts_df(spark, a=1, **{f"only{batch_id}": 1}), f"batch-{batch_id}"
        )
    assert [part.kind for part in table.current_parts()] == ["full", "added"]
    assert not table.upsert(make_counts_df(spark, a=1), "batch-0")
    assert_rows(
        table.read(), [("a", 4)] + [(f"only{batch_id}", 1) for batch_id in range(4)]
    )
    with pytest.raises(ValueError, match="label"):
        table.upsert(make_counts_df(spark, a=1), "../up")


def test_small_upserts_do_not_read_or_rewrite_base_files(spark, tmp_path, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    table = KeyedTable(
        spark, tmp_path / "a table", COUNTS_SCHEMA, ["key"], SumMerge(), max_parts=3
    )
    table.replace(
        spark.range(20_000).selectExpr(
            "if(id = 0, 'a', string(id)) AS key", "id AS count"
        )
    )
    base_files = {file: file.read_bytes() for file in tmp_path.rglob("*.parquet")}
    # Temporarily corrupt the base files so that any attempt to read them fails.
    for file, content in base_files.items():
        file.write_bytes(bytes(len(content)))
    for _ in range(3):
        table.upsert(make_counts_df(spark, a=1, b=2))
    for file, content in base_files.items():
        file.write_bytes(content)
    assert [part.kind for part in table.current_parts()] == ["full", "merged"]
    assert_rows(
        table.read().filter("key IN ('a', 'b', '7')"), [("a", 3), ("b", 6), ("7", 7)]
    )
    plan = final_plan(table.read())
    assert (
        plan.count("FileScan"),
        plan.count("Bucketed: true"),
        plan.count("Exchange"),
    ) == (2, 1, 1)
    assert spark.catalog.listTables() == []


def test_direct_read_returns_only_latest_published_rows(spark, tmp_path):
    def read_csv_directly():
        return rows(
            spark.read.csv(
                str(tmp_path), COUNTS_SCHEMA, header=True, pathGlobFilter="*.csv"
            )
        )

    table = PublishedTable(spark, tmp_path, COUNTS_SCHEMA, FORMATS["csv"])
    (tmp_path / "part-notes.txt").write_text("not part of the table")
    table.replace(make_counts_df(spark, a=1))
    table.replace(table.read().selectExpr("key", "count + 1 AS count"))
    with crash_at_commit(1), pytest.raises(Crash):
        table.replace(make_counts_df(spark, stopped=1))
    assert read_csv_directly() == rows(table.read()) == [("a", 2)]
    table.replace(make_counts_df(spark, b=3))
    assert read_csv_directly() == [("b", 3)] and not list(tmp_path.glob("_draft*"))
    assert (tmp_path / "part-notes.txt").read_text() == "not part of the table"


@pytest.mark.parametrize("moves", [0, 1, 2])
def test_next_write_completes_interrupted_publish(spark, tmp_path, monkeypatch, moves):
    table = PublishedTable(spark, tmp_path, COUNTS_SCHEMA)
    original_move = Location.move_to
    allowed_moves = iter(range(moves))
    table.replace(make_counts_df(spark, old=1))

    def move_until_crash(location, target):
        if next(allowed_moves, None) is None:
            raise Crash
        original_move(location, target)

    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(Location, "move_to", move_until_crash)
        table.replace(
            spark.createDataFrame(
                [("a", 1), ("b", 2)], COUNTS_SCHEMA
            ).repartitionByRange(2, "key")
        )
    assert_rows(table.read(), [("a", 1), ("b", 2)])
    table.append(make_counts_df(spark, c=3))
    assert_rows(spark.read.parquet(str(tmp_path)), [("a", 1), ("b", 2), ("c", 3)])


def test_orphaned_report_staging_dirs_are_archived(spark, tmp_path):
    orphaned_dir = tmp_path / f"_drafts-{'0' * 32}"
    unrelated_dir = tmp_path / "_drafts-of-someone-else"
    for directory in (orphaned_dir, unrelated_dir):
        directory.mkdir()
    ReportStore(spark, str(tmp_path)).write(
        "top_reviewers", make_reviewer_ranking(spark, ["a"])[1]
    )
    assert (
        list(tmp_path.glob("_drafts*")) == [unrelated_dir]
        and (tmp_path / "_retired" / orphaned_dir.name).exists()
    )


def test_merge_keeps_latest_version_and_combines_flags_with_or(spark):
    versions = [
        ("a", None, "oldest", True),
        ("a", 2, "newest", False),
        ("a", 1, "older", False),
    ]
    versions += [("b", None, None, False)]
    merged_df = LatestVersionMerge("version", flags=["flag"])(
        spark.createDataFrame(
            versions, "key string, version int, value string, flag boolean"
        ),
        ["key"],
    )
    assert_rows(merged_df, [("a", 2, "newest", True), ("b", None, None, False)])


def test_materialize_writes_to_session_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        path.startswith(checkpoint_uri)
        for path in materialize(spark.range(3), "test").inputFiles()
    )


def test_materialized_table_is_deleted_on_context_exit(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    files_before = snapshot_files(checkpoint_dir)
    with materialized(spark.range(3), "test") as df:
        assert df.count() == 3 and snapshot_files(checkpoint_dir) != files_before
    assert snapshot_files(checkpoint_dir) == files_before


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "test"
        )
