"""Streaming word frequency rankings over the review feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode

from starloom.functions.ratings import is_negative, is_positive
from starloom.functions.text import words
from starloom.operators.prepare import deduplicate_deliveries
from starloom.operators.words import (
    WORD_LIST_LENGTH,
    select_texts_with_band,
    commonest_first,
)
from starloom.plans.ranking import top_per_group
from starloom.sources.stored_table import StoredTable
from starloom.streaming.job import StreamJob


class WordFrequency(StreamJob):
    """The most frequent words in positive and in negative deliveries, with exact counts.

    Counts for all words are kept in the state store. Because counts only increase, the new top-N lists can be computed
    from the previous lists and the words updated in the batch.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, limit: int = WORD_LIST_LENGTH):
        super().__init__(spark, folder)
        self.limit = limit
        self.lists = StoredTable(
            spark,
            f"{folder}/lists",
            "band string, rank int, word string, frequency bigint",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            select_texts_with_band(
                deduplicate_deliveries(
                    stream_df.filter(is_positive() | is_negative()),
                    "overall",
                    "reviewText",
                )
            )
            .select("band", explode(words("reviewText")).alias("word"))
            .groupBy("band", "word")
            .agg(count("*").alias("frequency"))
        )

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        candidates_df = batch_df.unionByName(self.lists.read().drop("rank"))
        latest_counts_df = candidates_df.groupBy("band", "word").agg(
            F.max("frequency").alias("frequency")
        )
        self.lists.replace(
            top_per_group(latest_counts_df, ["band"], commonest_first(), self.limit),
            batch_label,
        )

    def read(self) -> DataFrame:
        return self.lists.read()
