"""Base class for streaming jobs, with one folder for the checkpoint and tables, and exactly-once batch writes."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starloom.plans.scratch import cached
from starloom.plans.sizes import shuffle_partitions
from starloom.streaming.sources import replay

_START_LOCK = threading.Lock()


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class StreamJob(ABC):
    """A streaming query and the tables it maintains under ``folder``.

    Starting a job on a stopped job's folder resumes from its checkpoint. Spark retries the unfinished batch with the
    same label, and tables that already committed it skip the write. ``settings`` overrides the session configuration
    for this job's query.
    """

    input_table = "review_feed"
    output_mode = "append"
    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming plan, including any stateful operators."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        """Write one micro-batch of the plan's output."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last committed batch."""

    def start(
        self,
        stream_df: DataFrame,
        interval: str | None = "1 minute",
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Trigger a micro-batch every ``interval`` or, if it is None, process all available input and stop.

        ``partitions`` overrides the session's shuffle partitions for this query. The state store keeps the partition
        count from the query's first run.
        """
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._on_batch)
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
        )
        # A query copies the session configuration on startup, so the overrides can be reverted immediately.
        shuffle_settings = (
            {"spark.sql.shuffle.partitions": str(partitions)} if partitions else {}
        )
        with _START_LOCK, _override_settings(
            stream_df.sparkSession, {**self.settings, **shuffle_settings}
        ):
            return writer.start()

    def drain(self, stream_df: DataFrame, partitions: int | None = None) -> DataFrame:
        """Process all currently available input and return the result."""
        self.start(stream_df, None, partitions).awaitTermination()
        return self.read()

    def backfill(
        self, historical_df: DataFrame, partitions: int | None = None
    ) -> DataFrame:
        """Replay historical rows of the input table through a new job in several batches and return the result.

        ``partitions`` defaults to the session's shuffle partitions and permanently fixes the state store's partition
        count, so size it for the stream that follows the backfill.
        """
        return self.drain(
            replay(historical_df, self.input_table, f"{self.folder}/arrivals"),
            partitions,
        )

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating a batch commits its state, so it must be evaluated once even if every write is skipped.
        with cached(batch_df):
            if batch_df.count():
                self.store(batch_df, f"batch-{batch_id}")
