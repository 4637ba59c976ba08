"""Streaming jobs that ingest raw input into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom import schemas
from starloom.operators.names import NAME_COLUMNS, parse_product_responses
from starloom.operators.prepare import prepare_reviews
from starloom.operators.quality import classify_lines, filter_rejected_lines
from starloom.plans.merges import LatestVersionMerge
from starloom.sources.stored_table import KeyedTable, StoredTable
from starloom.streaming.job import StreamJob


class ReviewIngest(StreamJob):
    """Ingests JSON lines into the prepared review table and routes invalid lines to a quarantine table."""

    input_table = "review_lines"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        derived_fields = (
            "reviewTime_unix timestamp, reviewText_length int, year int, month int"
        )
        self.reviews = StoredTable(
            spark,
            f"{folder}/reviews",
            f"line_id bigint, {schemas.REVIEW}, {derived_fields}",
        )
        self.quarantine = StoredTable(
            spark, f"{folder}/quarantine", schemas.REJECTED_LINE
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return classify_lines(stream_df)

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        self.reviews.append(
            prepare_reviews(batch_df.select("line_id", "review.*")), batch_label
        )
        self.quarantine.append(filter_rejected_lines(batch_df), batch_label)

    def read(self) -> DataFrame:
        return self.reviews.read()


class ProductNames(StreamJob):
    """Upserts each product's latest successful lookup, falling back to its latest failure if none has succeeded."""

    input_table = "product_responses"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._best = LatestVersionMerge("succeeded", "fetched_at", "response_id")
        schema = f"{schemas.PRODUCT_NAME}, succeeded boolean, fetched_at timestamp_ntz, response_id bigint"
        self.names = KeyedTable(spark, f"{folder}/names", schema, ["asin"], self._best)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return parse_product_responses(stream_df).withColumn(
            "succeeded", col("status") == "success"
        )

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        self.names.upsert(self._best(batch_df, ["asin"]), batch_label)

    def read(self) -> DataFrame:
        return self.names.read().select(*NAME_COLUMNS, "response_id")
