"""Ingest raw JSON exports into tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from starloom import schemas
from starloom.operators.prepare import clean_reviews
from starloom.operators.quality import (
    classify_lines,
    line_outcomes,
    filter_rejected_lines,
)
from starloom.plans.scratch import materialize
from starloom.sources.reviews import read_reviews
from starloom.sources.published_table import PublishedTable

logger = logging.getLogger(__name__)


def review_table(spark: SparkSession, path: str) -> PublishedTable:
    """Return the typed review table at ``path``, also readable with ``read_reviews(spark, path, "parquet")``."""
    return PublishedTable(spark, path, schemas.REVIEW)


def ingest_reviews(spark: SparkSession, input_path: str, table_path: str) -> int:
    """Overwrite the review table with cleaned reviews from JSON Lines exports and return the row count.

    Reports on the table benefit from column pruning instead of each reparsing the full JSON input.
    """
    table = review_table(spark, table_path)
    table.replace(clean_reviews(read_reviews(spark, input_path)))
    row_count = table.read().count()
    logger.info("stored %d reviews in %s", row_count, table_path)
    return row_count


def audit_lines(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Overwrite the quarantine table with lines that cleaning would reject and return outcome counts per file."""
    classified = materialize(classify_lines(lines).drop("review"), "line-outcomes")
    PublishedTable(lines.sparkSession, quarantine_path, schemas.REJECTED_LINE).replace(
        filter_rejected_lines(classified)
    )
    return line_outcomes(classified)
