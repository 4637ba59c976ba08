"""Helpers for building small test inputs and comparing results."""

import inspect
import itertools
import math
import uuid
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa

from starloom import schemas
from starloom.files import Location
from starloom.operators.prepare import prepare_reviews
from starloom.queries.index import all_queries

SECONDS_PER_DAY = 86_400
NEW_YEAR_2018 = 1_514_764_800
FEED_START = datetime(2018, 10, 1)

_DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER"}


def make_df(spark, schema, records):
    """Create a DataFrame from dicts, filling missing columns with null."""
    names = [column.split()[0] for column in schema.split(", ")]
    assert all(set(record) <= set(names) for record in records)
    return spark.createDataFrame(
        pa.table({name: [record.get(name) for record in records] for name in names}),
        schema,
    )


def review(asin="GAME", overall=5.0, reviewer=None, **fields):
    return {
        "asin": asin,
        "overall": None if overall is None else float(overall),
        "reviewerID": reviewer,
        **fields,
    }


def delivery(delivery_id, asin="GAME", overall=5.0, reviewer=None, hours=0.0, **fields):
    metadata = {
        "delivery_id": delivery_id,
        "received_at": FEED_START + timedelta(hours=hours),
    }
    return {**metadata, **review(asin, overall, reviewer, **fields)}


def make_response(response_id, asin, body=None, http_status=200, error=None, hours=0):
    metadata = {
        "response_id": response_id,
        "asin": asin,
        "fetched_at": FEED_START + timedelta(hours=hours),
    }
    return {**metadata, "http_status": http_status, "error": error, "body": body}


def make_prepared_reviews(spark, records):
    return prepare_reviews(make_df(spark, schemas.REVIEW, records))


def rows(df):
    """Collect a DataFrame as tuples, preserving row order and converting timestamps to naive UTC datetimes."""
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        ).to_pylist()
        for column in df.toArrow().columns
    ]
    return list(zip(*columns))


def _sort_key(row):
    non_float_keys = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_keys, [
        round(value, 6) for value in row if isinstance(value, float)
    ]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, int | float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def assert_rows(actual, expected, ordered=False):
    """Assert that a DataFrame or list of rows matches the expected tuples within floating-point tolerance."""
    actual = actual if isinstance(actual, list) else rows(actual)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for index, (left, right) in enumerate(zip(actual, expected)):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"row {index}: {left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def connect(data_dir):
    """Open an in-process DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for table in schemas.TABLES:
        path = Path(data_dir) / f"{table}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection


def assert_matches_sql(df, sql, data_dir):
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert [
            _DUCKDB_TYPES.get(dtype, dtype.upper()) for _, dtype in df.dtypes
        ] == list(map(str, expected.types))
        assert_rows(df, expected.fetchall())


def get_queries_with_sql():
    """Map each built-in query's name to its function and its SQL statement, or None if it has no SQL."""
    return {
        name: (query, getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
        for name, query in all_queries().items()
    }


def snapshot_files(folder):
    """Return the size and modification time of every file under a folder, keyed by relative path."""
    files = (path for path in Path(folder).rglob("*") if path.is_file())
    return {
        str(path.relative_to(folder)): (path.stat().st_size, path.stat().st_mtime_ns)
        for path in files
    }


class Crash(Exception):
    """Simulates the process being killed."""


@contextmanager
def crash_at_commit(commit_number):
    """Fail the given stored-table commit (1-based) after its data files have been written."""
    original_create = Location.create
    commit_counter = itertools.count(1)

    def failing_create(location, content=b""):
        if "/_committed/" in location.path and next(commit_counter) == commit_number:
            raise Crash
        original_create(location, content)

    with mock.patch.object(Location, "create", failing_create):
        yield


def final_plan(df):
    """Run the query and return its physical plan, omitting the initial plans that adaptive execution replaced."""
    df.collect()
    plan_lines, skip_indent = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        indent = len(line) - len(line.lstrip(" :+-"))
        if skip_indent is None or indent < skip_indent:
            skip_indent = indent if "== Initial Plan ==" in line else None
            plan_lines.append(line)
    return "\n".join(plan_lines)


def _executed_operators(df):
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        yield node
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes.extend(
            node.children().apply(index) for index in range(node.children().size())
        )


def max_operator_output_rows(df):
    """Return the maximum output row count of any operator in the executed plan."""
    nodes_with_counts = (
        node
        for node in _executed_operators(df)
        if node.metrics().contains("numOutputRows")
    )
    return max(
        node.metrics().apply("numOutputRows").value() for node in nodes_with_counts
    )


def min_sort_tasks(df):
    """Return the minimum number of tasks used by any sort in the executed plan."""
    sort_nodes = (node for node in _executed_operators(df) if node.nodeName() == "Sort")
    return min(node.outputPartitioning().numPartitions() for node in sort_nodes)


def rows_shuffled_and_written(spark, action):
    """Run an action and return the total shuffle write and file output records across its Spark jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    attempts = [
        status_store.lastStageAttempt(stage)
        for stage in stages
        if tracker.getStageInfo(stage)
    ]
    return sum(
        attempt.shuffleWriteRecords() + attempt.outputRecords() for attempt in attempts
    )
