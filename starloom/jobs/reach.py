"""Reviewer reach from stored monthly summaries."""

from pyspark.sql import DataFrame

from starloom.operators.approximate import monthly_reach_summaries
from starloom.sources.published_table import PublishedTable

SUMMARY_SCHEMA = (
    "platform string, year int, month int, review_count bigint, reviewers binary"
)


def store_reach_summaries(
    reviews: DataFrame, catalog: DataFrame, path: str
) -> PublishedTable:
    """Write one compact summary per platform and month. ``approximate.reviewer_reach`` needs only these summaries."""
    table = PublishedTable(reviews.sparkSession, path, SUMMARY_SCHEMA)
    table.replace(monthly_reach_summaries(reviews, catalog))
    return table
