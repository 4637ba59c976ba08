"""State tables with atomic commits, used by feed jobs and streams.

Each change is written to a new subfolder and then committed with a marker file. A job that fails before the commit
leaves the previous version readable. Nothing is renamed or deleted, so this also holds on object stores. Concurrent
writers are not supported.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from starloom.files import Location
from starloom.plans.merges import MergeStrategy
from starloom.plans.sizes import shuffle_partitions
from starloom.sources.formats import PARQUET, FileFormat


class Part(NamedTuple):
    """A committed write. A ``full`` part replaces all earlier parts, and an ``added`` part appends to them.

    A ``merged`` part replaces the parts written since the last full part.
    """

    number: str
    kind: str
    attempt: str
    label: str

    @classmethod
    def parse(cls, marker_name: str) -> "Part":
        """Parse a part from its commit marker's file name."""
        return cls(*marker_name.split("-", 3))

    @property
    def name(self) -> str:
        """The file name of the part's commit marker."""
        return "-".join(self)


class StoredTable:
    """A table under ``path`` with atomic overwrites and appends.

    A write may have a label, such as a batch ID, that acts as an idempotency key. A second write with the same label
    is a no-op, so batches can be replayed safely.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        file_format: FileFormat = PARQUET,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = str(path)
        self.schema = schema
        self.file_format = file_format
        self.partition_by = partition_by
        self._markers = Location(spark, f"{self.path}/_committed")
        self._parts: list[Part] = []

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self.parts())

    def has(self, label: str | None) -> bool:
        """Return whether a write with this label has been committed."""
        return any(part.label == label for part in self.parts())

    def parts(self) -> list[Part]:
        """List all committed parts, oldest first."""
        if not self._parts:
            self._parts = [Part.parse(name) for name in self._markers.names()]
        # A stream commits thousands of times, so fetch only the new commit markers.
        while self._parts and (
            new_markers := self._markers.names_matching(f"{self._next_number()}-*")
        ):
            self._parts += map(Part.parse, new_markers)
        return list(self._parts)

    def current_parts(self) -> list[Part]:
        """List the parts that have not been superseded."""
        base_parts, delta_parts = [], []
        for part in self.parts():
            if part.kind == "added":
                delta_parts.append(part)
            else:
                base_parts, delta_parts = (
                    ([part], []) if part.kind == "full" else (base_parts, [part])
                )
        return base_parts + delta_parts

    def folders(self, parts: Sequence[Part] | None = None) -> list[str]:
        """List the data folders of ``parts`` (default: the current parts). External tools can read them directly."""
        return [
            f"{self.path}/part={part.name}"
            for part in (self.current_parts() if parts is None else parts)
        ]

    def superseded_folders(self) -> list[str]:
        """List the folders of superseded parts. A retention policy may delete them once no reader uses them."""
        current_parts = set(self.current_parts())
        return self.folders([part for part in self._parts if part not in current_parts])

    def read(self) -> DataFrame:
        """Read a snapshot of the committed rows. Later writes do not affect the returned DataFrame."""
        return self.read_parts(self.current_parts())

    def read_parts(self, parts: Sequence[Part]) -> DataFrame:
        """Read the rows of the given parts."""
        reader = self.file_format.reader(self.spark, self.schema)
        if parts and self.partition_by:
            reader = reader.option("basePath", self.path)
        return reader.load(self.folders(parts)).drop("part")

    def replace(self, df: DataFrame, label: str | None = None) -> bool:
        """Overwrite the table with ``df``, which may read from it. Return False if ``label`` is already committed."""
        return self._write(df, "full", label)

    def append(self, df: DataFrame, label: str | None = None) -> bool:
        """Append ``df`` without modifying existing files. Return False if ``label`` is already committed."""
        return self._write(df, "added", label)

    def _next_number(self) -> str:
        return f"{int(self._parts[-1].number) + 1 if self._parts else 1:010d}"

    def _write(self, df: DataFrame, kind: str, label: str | None) -> bool:
        if label is not None and not re.fullmatch(r"[A-Za-z0-9_.-]+", label):
            raise ValueError(
                f"a label consists of letters, digits, '_', '.' and '-', unlike {label!r}"
            )
        if self.has(label):
            return False
        part = Part(self._next_number(), kind, uuid.uuid4().hex[:8], label or "")
        commit_metadata = self._store(df, part)
        (self._markers / part.name).create(commit_metadata.encode())
        return True

    def _store(self, df: DataFrame, part: Part) -> str:
        """Write a part's data files and return the metadata to store in its commit marker."""
        writer = self.file_format.writer(df)
        (writer.partitionBy(*self.partition_by) if self.partition_by else writer).save(
            *self.folders([part])
        )
        return ""


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key, updated by upserts. The ``keys`` columns must be non-null.

    An upsert appends a delta part without reading existing data. The base is a single full part, bucketed by key, which
    a read scans once and joins to the deltas without shuffling the base. At ``max_parts`` current parts, the deltas
    are compacted into one. The base is rewritten only when the deltas have reached half its size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        merge: MergeStrategy,
        max_parts: int = 32,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.merge = merge
        self.max_parts = max_parts

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        base_parts, delta_parts = self._bulk_and_upserts()
        changes_df = self.merge(self.read_parts(delta_parts), self.keys)
        if not base_parts:
            return changes_df
        base_df = self._read_buckets(*base_parts)
        return (
            self.merge.joined(base_df, changes_df, self.keys)
            if delta_parts
            else base_df
        )

    def upsert(self, df: DataFrame, label: str | None = None) -> bool:
        """Upsert ``df``, which must have at most one row per key. Return False if ``label`` is already committed."""
        written = self.append(df, label)
        base_parts, delta_parts = self._bulk_and_upserts()
        if written and len(base_parts + delta_parts) >= self.max_parts:
            if 2 * self._bytes(delta_parts) >= self._bytes(base_parts):
                self.compact()
            else:
                self._write(
                    self.merge(self.read_parts(delta_parts), self.keys), "merged", None
                )
        return written

    def compact(self) -> None:
        """Rewrite the table as a single base part, so that reads have no deltas to merge."""
        self.replace(self.read())

    def _bulk_and_upserts(self) -> tuple[list[Part], list[Part]]:
        parts = self.current_parts()
        return [part for part in parts if part.kind == "full"], [
            part for part in parts if part.kind != "full"
        ]

    def _bytes(self, parts: Sequence[Part]) -> int:
        return sum(
            Location(self.spark, folder).size() for folder in self.folders(parts)
        )

    def _store(self, df: DataFrame, part: Part) -> str:
        if part.kind != "full":
            return super()._store(df, part)
        num_buckets, (folder,) = shuffle_partitions(df), self.folders([part])
        writer = self.file_format.writer(
            df.repartition(num_buckets, *self.keys)
        ).bucketBy(num_buckets, *self.keys)
        with _temporary_table_name(df.sparkSession) as table_name:
            writer.sortBy(*self.keys).saveAsTable(
                table_name, path=Location(self.spark, folder).uri
            )
        return str(num_buckets)

    def _read_buckets(self, part: Part) -> DataFrame:
        num_buckets, (folder,) = (self._markers / part.name).read_bytes(), self.folders(
            [part]
        )
        if not num_buckets:
            return self.read_parts([part])
        bucket_spec = (
            f"CLUSTERED BY ({', '.join(self.keys)}) INTO {int(num_buckets)} BUCKETS"
        )
        with _temporary_table_name(self.spark) as table_name:
            statement = f"CREATE TABLE {table_name} ({self.schema}) USING parquet {bucket_spec} LOCATION {{folder}}"
            self.spark.sql(statement, folder=Location(self.spark, folder).uri)
            return self.spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only for catalog tables. The table is external, so dropping it keeps its data files.
    """
    table_name = f"starloom_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
