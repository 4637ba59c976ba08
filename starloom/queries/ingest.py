"""Raw data ingestion and data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from starloom.jobs.ingest import audit_lines, ingest_reviews, review_table
from starloom.operators import quality
from starloom.plans.scratch import create_scratch_folder
from starloom.queries.common import (
    REVIEW_DATE_SQL,
    export_lines_to_scratch,
    with_helpful_columns,
)
from starloom.sources.tables import read_table

_JSON_LINES_SQL = "(SELECT *, CASE WHEN json_valid(raw_line) THEN raw_line::JSON END AS j FROM review_lines)"

PARSED_LINES_SQL = f"""(
    SELECT line_id, j ->> 'asin' AS asin, j ->> 'reviewerID' AS reviewerID,
           CASE WHEN json_type(j, '$.overall') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (j ->> 'overall')::DOUBLE END
               AS overall,
           j ->> 'reviewText' AS reviewText, j ->> 'summary' AS summary,
           CASE WHEN json_type(j, '$.unixReviewTime') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(j ->> 'unixReviewTime' AS BIGINT) END AS unixReviewTime,
           CASE WHEN json_type(j, '$.verified') = 'BOOLEAN' THEN (j ->> 'verified')::BOOLEAN END AS verified,
           j ->> 'vote' AS vote,
           CASE WHEN json_type(j, '$.helpful') = 'ARRAY'
                 AND list_has_all(['BIGINT', 'UBIGINT', 'NULL'], json_type(j, '$.helpful[*]'))
                THEN try_cast(j -> 'helpful' AS BIGINT[]) END AS helpful
    FROM {_JSON_LINES_SQL} WHERE json_type(j) = 'OBJECT'
)"""


def ingest_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw JSON lines into a cleaned, typed review table."""
    table_path = create_scratch_folder(spark, "reviews")
    ingest_reviews(spark, export_lines_to_scratch(spark, data_dir), table_path)
    return with_helpful_columns(review_table(spark, table_path).read())


INGEST_REVIEW_LINES_SQL = f"""
SELECT * EXCLUDE (line_id, helpful), helpful[1] AS helpful_useful, helpful[2] AS helpful_total
FROM {PARSED_LINES_SQL} WHERE asin IS NOT NULL AND overall IS NOT NULL
"""


def review_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw lines by file and validation outcome, and quarantine those that cleaning would drop."""
    return audit_lines(
        read_table(spark, data_dir, "review_lines"),
        create_scratch_folder(spark, "quarantine"),
    )


REVIEW_LINE_AUDIT_SQL = rf"""
SELECT file_name,
       CASE WHEN regexp_full_match(raw_line, '[ \t]*') THEN 'blank'
            WHEN json_type(j) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN (j ->> 'asin') IS NULL THEN 'no_asin'
            WHEN (j ->> 'overall') IS NULL THEN 'no_rating'
            WHEN json_type(j, '$.overall') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'bad_rating'
            ELSE 'kept' END AS outcome,
       count(*) AS line_count, min(line_id) AS first_line_id
FROM {_JSON_LINES_SQL} GROUP BY 1, 2
"""


def infer_review_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer field names and types from the raw JSON lines."""
    return quality.infer_review_schema(read_table(spark, data_dir, "review_lines"))


INFER_REVIEW_SCHEMA_SQL = f"""
SELECT field_name,
       CASE WHEN bool_and(kind IN ('BIGINT', 'UBIGINT')) THEN 'long'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean' WHEN bool_and(kind = 'ARRAY') THEN 'array'
            WHEN bool_and(kind = 'OBJECT') THEN 'struct' ELSE 'string' END AS inferred_type,
       count(kind) AS value_count
FROM (
    SELECT unnest(json_keys(j)) AS field_name, nullif(unnest(json_type(j, '$.*')), 'NULL') AS kind
    FROM {_JSON_LINES_SQL} WHERE json_type(j) = 'OBJECT'
)
GROUP BY field_name
"""


def review_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, out-of-range and unmatched values and duplicate rows in the raw review table."""
    raw_df = read_table(spark, data_dir, "reviews")
    catalog_df = read_table(spark, data_dir, "product_catalog")
    return quality.review_quality_profile(raw_df, catalog_df)


REVIEW_QUALITY_PROFILE_SQL = f"""
SELECT check_name, failed_rows, total_rows FROM (
    UNPIVOT (
        SELECT count(*) AS total_rows, count(*) - count(asin) AS null_asin, count(*) - count(overall) AS null_overall,
               count(*) - count(reviewerID) AS null_reviewer, count(*) - count(reviewText) AS null_text,
               count(*) - count(unixReviewTime) AS null_time, count(*) - count(verified) AS null_verified,
               count(*) FILTER (NOT regexp_full_match(asin, '[A-Z0-9]{{10}}')) AS bad_asin,
               count(*) FILTER (overall NOT IN (1, 2, 3, 4, 5)) AS bad_rating,
               count(*) FILTER (year({REVIEW_DATE_SQL}) NOT BETWEEN 1996 AND 2018) AS bad_time,
               count(*) FILTER (NOT regexp_full_match(vote, '[0-9]+')) AS bad_vote,
               count(asin) FILTER (asin NOT IN (SELECT asin FROM product_catalog)) AS unknown_product,
               count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM reviews)) AS repeated_row
        FROM reviews
    ) ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME check_name VALUE failed_rows
)
"""
