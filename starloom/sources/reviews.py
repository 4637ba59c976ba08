"""Read and write review exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom import schemas
from starloom.functions.json_values import with_json_object
from starloom.sources.published_table import PublishedTable
from starloom.sources.stored_table import StoredTable


def read_reviews(
    spark: SparkSession,
    path: str,
    file_format: str = "json",
    schema: str | None = schemas.REVIEW,
) -> DataFrame:
    """Read raw reviews from a file or folder at any Hadoop URI.

    ``json`` reads plain or compressed JSON Lines and skips lines that are not a single JSON object. ``parquet`` reads
    plain or partitioned Parquet, or a table written by a job or stream. With ``schema=None``, Spark infers the schema
    in an extra pass, and a single quoted rating causes the whole column to be inferred as a string.
    """
    if file_format == "json":
        if schema is None:
            return spark.read.json(path)
        parsed_df = with_json_object(spark.read.text(path), "value", schema, "review")
        return parsed_df.filter(col("review").isNotNull()).select("review.*")
    if file_format == "parquet":
        reader = spark.read if schema is None else spark.read.schema(schema)
        published_paths = [
            file.path for file in PublishedTable(spark, path, schemas.REVIEW).files()
        ]
        return reader.parquet(
            *(
                published_paths
                or StoredTable(spark, path, schemas.REVIEW).folders()
                or [path]
            )
        )
    raise ValueError(
        f"reviews are read from 'json' or 'parquet', not from {file_format!r}"
    )


def export_lines(lines_df: DataFrame, path: str) -> None:
    """Write the ``raw_line`` column unchanged to a new folder of JSON Lines files."""
    lines_df.select("raw_line").write.text(path)
