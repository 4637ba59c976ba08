"""Read the Parquet input tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from starloom import schemas


def read_parquet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a Parquet file or folder using the schema of the input table ``table_name``."""
    return spark.read.schema(schemas.TABLES[table_name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``."""
    return read_parquet(spark, f"{data_dir}/{table_name}.parquet", table_name)
