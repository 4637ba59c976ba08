"""File formats configured for lossless write/read round trips."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source with matching options for writing and reading."""

    name: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer for ``df`` in this format."""
        return df.write.format(self.name).options(**self.write_options)

    def reader(self, spark: SparkSession, schema: str) -> DataFrameReader:
        """Return a reader for this format with an explicit schema."""
        return spark.read.format(self.name).schema(schema).options(**self.read_options)


# Standard CSV: quotes are escaped by doubling, and no other character is special inside a quoted field.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}

PARQUET = FileFormat("parquet")
JSON_LINES = FileFormat("json", read_options={"mode": "FAILFAST"})
# Null is written as an empty field and the empty string as "". The reader only distinguishes them if nullValue
# is non-empty, so it is set to a sentinel that does not occur in the data.
CSV = FileFormat(
    "csv",
    write_options={
        **_CSV_DIALECT,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    read_options={
        **_CSV_DIALECT,
        "multiLine": "true",
        "nullValue": "\uffff\uffff",
        "mode": "FAILFAST",
    },
)

FORMATS = {file_format.name: file_format for file_format in (CSV, JSON_LINES, PARQUET)}
