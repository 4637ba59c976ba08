"""Data quality checks on raw input. Run them before cleaning, which silently drops invalid rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    explode,
    from_json,
    getbit,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    year,
    zeroifnull,
)

from starloom import schemas
from starloom.functions.dates import utc_date
from starloom.functions.json_values import json_kind, with_json_object, with_json_value


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``raw_line`` into a ``review`` struct and add its validation ``outcome``.

    The outcome is the first match among ``blank``, ``malformed`` (not a single JSON object), ``no_asin``,
    ``no_rating``, ``bad_rating`` (not a JSON number) and ``kept``. ``raw_line`` is set to null for kept lines, since
    ``review`` contains all the relevant fields.
    """
    review = col("review")
    # Only the few lines without a valid rating are parsed a second time.
    raw_rating = from_json("raw_line", "overall string")["overall"]
    outcome = (
        when(
            review.isNull(),
            when(col("raw_line").rlike(r"\A[ \t]*\z"), "blank").otherwise("malformed"),
        )
        .when(review["asin"].isNull(), "no_asin")
        .when(review["overall"].isNotNull(), "kept")
        .when(raw_rating.isNull(), "no_rating")
        .otherwise("bad_rating")
    )
    return (
        with_json_object(lines, "raw_line", schemas.REVIEW, "review")
        .withColumn("outcome", outcome)
        .withColumn("raw_line", when(col("outcome") != "kept", col("raw_line")))
    )


def filter_rejected_lines(classified_lines: DataFrame) -> DataFrame:
    """Return the lines that cleaning drops, with their original text and rejection reason."""
    return classified_lines.filter(col("outcome") != "kept").select(
        "line_id", "file_name", "raw_line", "outcome"
    )


def line_outcomes(classified_lines: DataFrame) -> DataFrame:
    """Return the line count and first line ID per file and outcome."""
    return classified_lines.groupBy("file_name", "outcome").agg(
        F.count("*").alias("line_count"), F.min("line_id").alias("first_line_id")
    )


def infer_review_schema(lines: DataFrame) -> DataFrame:
    """Return the inferred type and non-null count of each top-level field of the JSON objects in ``raw_line``.

    A mix of integers and fractional numbers widens to ``double``. Other mixed types and all-null fields are ``string``.
    """
    kind = col("kind")
    # Parsing loses whether an integer too large for 64 bits was written with a fractional part, so check the raw text.
    overflows_long = F.abs(col("value").try_cast("double")) >= 2.0**63
    raw_value = from_json("raw_line", "map<string,string>")[col("field_name")]
    value_type = (
        when(kind == "STRING", "string")
        .when(kind == "BIGINT", "long")
        .when(
            kind.isin("DECIMAL", "DOUBLE"),
            when(overflows_long & raw_value.rlike(r"\A-?[0-9]+\z"), "long").otherwise(
                "double"
            ),
        )
        .when(kind == "BOOLEAN", "boolean")
        .when(kind == "ARRAY", "array")
        .when(kind == "OBJECT", "struct")
    )

    def all_types_in(*types: str) -> Column:
        return bool_and(col("type").isin(*types))

    inferred_type = when(all_types_in("long"), "long").when(
        all_types_in("long", "double"), "double"
    )
    for type_name in ("boolean", "array", "struct"):
        inferred_type = inferred_type.when(all_types_in(type_name), type_name)
    return (
        with_json_value(lines, "raw_line", "line")
        .select(
            "raw_line",
            explode(col("line").try_cast("map<string,variant>")).alias(
                "field_name", "value"
            ),
        )
        .withColumn("kind", json_kind(col("value")))
        .select("field_name", value_type.alias("type"))
        .groupBy("field_name")
        .agg(
            inferred_type.otherwise("string").alias("inferred_type"),
            F.count("type").alias("value_count"),
        )
    )


def _row_checks(first_year: int, last_year: int) -> dict[str, Column]:
    in_year_range = year(utc_date()).between(first_year, last_year)
    return {
        "null_asin": col("asin").isNull(),
        "null_overall": col("overall").isNull(),
        "null_reviewer": col("reviewerID").isNull(),
        "null_text": col("reviewText").isNull(),
        "null_time": col("unixReviewTime").isNull(),
        "null_verified": col("verified").isNull(),
        "bad_asin": ~col("asin").rlike(r"\A[A-Z0-9]{10}\z"),
        "bad_rating": ~col("overall").isin(1, 2, 3, 4, 5),
        "bad_time": col("unixReviewTime").isNotNull() & ~in_year_range.eqNullSafe(True),
        "bad_vote": ~col("vote").rlike(r"\A[0-9]+\z"),
    }


def review_quality_profile(
    raw_reviews: DataFrame,
    catalog: DataFrame,
    first_year: int = 1996,
    last_year: int = 2018,
) -> DataFrame:
    """Count the raw reviews that fail each check for nulls, invalid values, unmatched products and duplicates.

    The table is scanned once. Rows are compared by SHA-256 digest to avoid shuffling the review text.
    """
    checks = _row_checks(first_year, last_year)
    failure_bitmask = sum(
        when(has_failed, 1 << bit).otherwise(0)
        for bit, has_failed in enumerate(checks.values())
    )
    digest = unhex(sha2(to_json(struct(*raw_reviews.columns)), 256))
    product_counts = (
        raw_reviews.groupBy("asin", failure_bitmask.alias("failures"), digest)
        .count()
        .groupBy("asin", "failures")
        .agg(F.sum("count").alias("rows"), F.count("*").alias("distinct_rows"))
        .join(catalog.select("asin", lit(True).alias("listed")), "asin", "left")
    )
    failure_counts = {
        name: col("rows") * getbit("failures", lit(bit))
        for bit, name in enumerate(checks)
    }
    failure_counts["unknown_product"] = when(
        col("asin").isNotNull() & col("listed").isNull(), col("rows")
    )
    failure_counts["repeated_row"] = col("rows") - col("distinct_rows")
    totals = product_counts.agg(
        *(
            zeroifnull(F.sum(count)).alias(name)
            for name, count in {**failure_counts, "total_rows": col("rows")}.items()
        )
    )
    check_results = totals.unpivot(
        "total_rows", list(failure_counts), "check_name", "failed_rows"
    )
    return check_results.select("check_name", "failed_rows", "total_rows")
