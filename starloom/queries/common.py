"""Shared helpers and SQL fragments for the built-in queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get

from starloom.operators.prepare import prepare_reviews
from starloom.plans.scratch import create_scratch_folder
from starloom.sources.reviews import export_lines
from starloom.sources.tables import read_table


def load_prepared_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``reviews`` table, clean it and add derived columns."""
    return prepare_reviews(read_table(spark, data_dir, "reviews"))


def export_lines_to_scratch(spark: SparkSession, data_dir: str) -> str:
    """Export the ``review_lines`` table to a scratch folder as JSON Lines files and return its path."""
    path = f"{create_scratch_folder(spark, 'export')}/lines"
    export_lines(read_table(spark, data_dir, "review_lines"), path)
    return path


def with_helpful_columns(reviews_df: DataFrame) -> DataFrame:
    """Replace the ``helpful`` array with its first two elements, ``helpful_useful`` and ``helpful_total``."""
    helpful_cols = {
        "helpful_useful": get("helpful", 0),
        "helpful_total": get("helpful", 1),
    }
    return reviews_df.withColumns(helpful_cols).drop("helpful")


def rounded_sql(expr: str, scale: int = 2) -> str:
    """Build SQL that rounds a double as Spark does: from its shortest decimal form, with halves away from zero."""
    return f"round(({expr})::VARCHAR::DECIMAL(38, 20), {scale})::DOUBLE"


def words_sql(min_length: int = 4) -> str:
    """Build SQL that tokenizes ``reviewText`` into a list of words."""
    normalized_text = r"regexp_replace(lower(reviewText), '[^a-z\s\x0b]', '', 'g')"
    return rf"list_filter(regexp_split_to_array({normalized_text}, '[\s\x0b]+'), lambda w: length(w) >= {min_length})"


REVIEW_DATE_SQL = "make_timestamp(unixReviewTime * 1000000)::DATE"
BAND_SQL = (
    "CASE WHEN overall >= 4 THEN 'positive' WHEN overall <= 2 THEN 'negative' END"
)
MEAN_RATING_SQL = rounded_sql("avg(overall)")

KEPT_REVIEWS_SQL = f"""(
    SELECT *, {REVIEW_DATE_SQL} AS review_date, {BAND_SQL} AS band
    FROM reviews WHERE asin IS NOT NULL AND overall IS NOT NULL
)"""

DELIVERIES_SQL = f"""(
    SELECT DISTINCT *, {REVIEW_DATE_SQL} AS review_date, {BAND_SQL} AS band
    FROM review_feed WHERE asin IS NOT NULL AND overall IS NOT NULL
)"""
