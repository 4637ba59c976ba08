"""Streaming sources for the input tables."""

import math

from pyspark.sql import DataFrame, SparkSession

from starloom import schemas
from starloom.files import Location
from starloom.plans.sizes import estimate_partitions

FILES_PER_BATCH = 1_000


def read_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files as they arrive in a folder, using the input table's declared schema."""
    reader = spark.readStream.schema(schemas.TABLES[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder)


def replay(
    df: DataFrame, table_name: str, folder: str, num_batches: int = 3
) -> DataFrame:
    """Stage an input table's rows in a new folder and stream them in ``num_batches`` batches (more for large input)."""
    rows_per_file = math.ceil(df.count() / (num_batches * estimate_partitions(df)))
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
    num_files = sum(
        name.startswith("part-") for name in Location(df.sparkSession, folder).names()
    )
    return read_stream(
        df.sparkSession,
        folder,
        table_name,
        min(math.ceil(num_files / num_batches), FILES_PER_BATCH),
    )
