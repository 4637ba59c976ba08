"""Approximate queries for inputs where exact results are too expensive."""

from pyspark.sql import DataFrame, SparkSession

from starloom.jobs.reach import store_reach_summaries
from starloom.operators import approximate
from starloom.plans.scratch import create_scratch_folder
from starloom.queries.common import load_prepared_reviews
from starloom.sources.tables import read_table


def approx_global_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of products, reviewers and product-reviewer pairs."""
    return approximate.approx_global_statistics(load_prepared_reviews(spark, data_dir))


def approx_reviewer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reviewers per platform and year from compact, persisted monthly summaries."""
    reviews_df = load_prepared_reviews(spark, data_dir)
    catalog_df = read_table(spark, data_dir, "product_catalog")
    return approximate.reviewer_reach(
        store_reach_summaries(
            reviews_df, catalog_df, create_scratch_folder(spark, "reach")
        ).read()
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate review length percentiles for each rating."""
    return approximate.approx_length_quantiles(load_prepared_reviews(spark, data_dir))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent words in positive and negative reviews without counting the full vocabulary."""
    return approximate.approx_frequent_words(load_prepared_reviews(spark, data_dir))
