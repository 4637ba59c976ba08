"""Product name cache, stored as plain UTF-8 JSON."""

import json
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, raise_error, when

from starloom import schemas
from starloom.files import Location, RunOwnedFolder
from starloom.plans.scratch import materialized
from starloom.sources.formats import JSON_LINES
from starloom.sources.published_table import PublishedTable

_LAYOUT_DETECTION_BYTES = 4_096
_BYTE_ORDER_MARK = b"\xef\xbb\xbf"


class NameCache(PublishedTable):
    """A cache with one row per product, backed by a file or folder. Each file holds JSON Lines or one JSON array.

    All non-hidden files are read, whichever program wrote them, so an existing cache needs no migration. Appends add
    JSON Lines files, and a repair retires all existing files and writes new ones. On its first write, a single-file
    cache is converted to a folder of the same name containing the original file.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, schemas.PRODUCT_NAME, JSON_LINES)
        self._folder_to_be = self.folder.parent / f"_{self.folder.name}.folder"

    def files(self) -> list[Location]:
        if not self.folder.exists():
            return _list_files_recursively(self._folder_to_be)
        return (
            [self.folder]
            if self.folder.is_file()
            else [
                file
                for entry in super().files()
                for file in _list_files_recursively(entry)
            ]
        )

    def read(self) -> DataFrame:
        """Read the cached names. Malformed JSON raises an error that includes the file path."""
        paths_by_layout = {False: []}
        for file in self.files():
            paths_by_layout.setdefault(_is_json_array_file(file), []).append(file.path)
        return reduce(
            DataFrame.union,
            (
                self._read(paths, multiline)
                for multiline, paths in paths_by_layout.items()
            ),
        )

    def draft(self, df: DataFrame) -> RunOwnedFolder:
        if not (self.folder.is_file() or self._folder_to_be.exists()):
            return super().draft(df)
        # Materialize first, because the DataFrame may read from the file that is about to be moved.
        with materialized(df, "names") as materialized_df:
            if self.folder.is_file():
                self.folder.move_to(self._folder_to_be / self.folder.name)
            self._folder_to_be.move_to(self.folder)
            return super().draft(materialized_df)

    def _holds_rows(self, name: str) -> bool:
        return _is_visible(name)

    def _read(self, paths: list[str], multiline: bool) -> DataFrame:
        options = {
            "multiLine": multiline,
            "columnNameOfCorruptRecord": "broken",
            "allowSingleQuotes": False,
        }
        names_df = (
            self.spark.read.schema(f"{self.schema}, broken string")
            .options(**options)
            .json(paths)
        )
        error_message = concat(
            lit("the name cache is not valid JSON: "), "_metadata.file_path"
        )

        def raise_if_corrupt(value: Column) -> Column:
            return when(col("broken").isNull(), value).otherwise(
                raise_error(error_message)
            )

        # Check the rows and each column, so that no filter or projection can skip a corrupt record.
        columns = (
            raise_if_corrupt(col(name)).alias(name)
            for name in names_df.drop("broken").columns
        )
        return names_df.filter(raise_if_corrupt(lit(True))).select(*columns)


def read_product_names(spark: SparkSession, path: str) -> DataFrame:
    """Read product names from a file or folder of JSON Lines or JSON arrays (compact or pretty-printed)."""
    cache = NameCache(spark, path)
    if not (cache.exists() or cache.folder.exists()):
        raise FileNotFoundError(f"there are no names at {path}")
    return cache.read()


def export_names(names_df: DataFrame, path: str, layout: str = "lines") -> None:
    """Write product names to a new folder as JSON Lines (``lines``) or one indented array per file (``array``)."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def to_json_array(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"text": ["["]})
        for batch_index, batch in enumerate(filter(len, batches)):
            elements = json.dumps(
                batch.to_pylist(), indent=2, ensure_ascii=False
            ).strip("[]\n")
            yield pa.record_batch(
                {"text": [",", elements] if batch_index else [elements]}
            )
        yield pa.record_batch({"text": ["]"]})

    if layout == "lines":
        JSON_LINES.writer(names_df).save(path)
    elif layout == "array":
        names_df.mapInArrow(to_json_array, "text string").write.option(
            "maxRecordsPerFile", 0
        ).text(path)
    else:
        raise ValueError(f"a layout is 'lines' or 'array', not {layout!r}")


def _is_visible(name: str) -> bool:
    return not name.startswith((".", "_"))


def _list_files_recursively(entry: Location) -> list[Location]:
    if entry.is_file():
        return [entry]
    return [
        file
        for name in filter(_is_visible, entry.names())
        for file in _list_files_recursively(entry / name)
    ]


def _is_json_array_file(file: Location) -> bool:
    return (
        file.read_bytes(_LAYOUT_DETECTION_BYTES)
        .removeprefix(_BYTE_ORDER_MARK)
        .lstrip()
        .startswith(b"[")
    )
