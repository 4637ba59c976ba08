"""Scratch storage for intermediate results that survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starloom.files import Location


def _get_scratch_root(spark: SparkSession) -> Location:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return Location(spark, checkpoint_dir)
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Location(spark, f"file://{tempfile.gettempdir()}")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts until the application ends.

    Only a local session may leave that setting unset; it then works in the machine's temporary folder.
    """
    return _get_scratch_root(spark).session_folder(f"starloom-{label}").path


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed only once.

    This truncates the lineage like ``checkpoint()``. Parquet also provides compression, column pruning and accurate
    size statistics for the optimizer.
    """
    return _stored(df, f"{create_scratch_folder(df.sparkSession, label)}/rows")


@contextmanager
def materialized(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the table on exit. No result may depend on it after the ``with`` block."""
    with _get_scratch_root(df.sparkSession).temporary_folder(
        f"starloom-{label}"
    ) as folder:
        yield _stored(df, f"{folder.path}/rows")


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` and unpersist it on exit. Lineage is preserved, so lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
