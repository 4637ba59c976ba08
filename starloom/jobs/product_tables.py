"""Jobs that write tables with one row per product."""

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.prepare import clean_reviews
from starloom.operators.products import product_scorecard
from starloom.operators.rankings import product_scores
from starloom.schemas import select_review_schema
from starloom.sources.report_store import ReportStore
from starloom.sources.reviews import read_reviews
from starloom.sources.published_table import PublishedTable

SCORECARD_SCHEMA = (
    "asin string, product_name string, platform string, review_count bigint, reviewer_count bigint, "
    "avg_rating double, std_rating double, positive_count bigint, negative_count bigint, verified_count bigint, "
    "first_review date, last_review date"
)


def run_product_scores(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    input_format: str = "json",
    preview_rows: int = 10,
) -> PublishedTable:
    """Write each product's mean score and review count as sorted CSV, overwriting previous scores.

    Also prints the input schema and the first ``preview_rows`` rows. The preview comes from the output table, so the
    input is scanned only once.
    """
    read_reviews(spark, input_path, input_format).printSchema()
    raw_df = read_reviews(
        spark, input_path, input_format, select_review_schema("asin", "overall")
    )
    store = ReportStore(spark, output_dir)
    store.score_table.replace(product_scores(clean_reviews(raw_df)))
    store.read_product_scores(preview_rows).show(preview_rows, truncate=False)
    return store.score_table


def store_scorecard(
    reviews: DataFrame, names: DataFrame, catalog: DataFrame, path: str
) -> PublishedTable:
    """Build the product scorecard from prepared reviews and overwrite the table at ``path``."""
    table = PublishedTable(reviews.sparkSession, path, SCORECARD_SCHEMA)
    table.replace(product_scorecard(reviews, names, catalog))
    return table
