"""Parse product names from lookup responses and join them to product IDs.

``names`` is always a table of ``asin``, ``product_name``, ``url`` and ``status`` with one row per product.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    format_string,
    lit,
    when,
)

from starloom.functions.json_values import (
    is_blank,
    is_object,
    json_kind,
    value_at,
    with_json_value,
)
from starloom.functions.ratings import review_count
from starloom.plans.ranking import first_per_group
from starloom.plans.sizes import broadcast_if_small, fits_broadcast
from starloom.plans.skew import exclude_keys

URL_PREFIX = "https://shop.example/dp/"
NAME_COLUMNS = ["asin", "product_name", "url", "status"]
# Fields of a response's ``result.detail`` that may contain the name, in priority order.
TITLE_KEYS = ("title", "title_excluding_variant_name")

# Placeholders for lookups that return no name. Stored name tables and their consumers depend on these exact strings.
PLACEHOLDER_PREFIX = "N/A - "
NO_TITLE = "N/A - Título no encontrado"
NO_DETAILS = "N/A - Detalles no encontrados"
CONNECTION_ERROR = "N/A - Error de conexión"
UNEXPECTED_ERROR = "N/A - Error inesperado"
HTTP_ERROR = "N/A - Error %d"


def latest_first() -> list[Column]:
    """Return the sort order for a product's lookup responses, latest first."""
    return [desc("fetched_at"), desc("response_id")]


def is_placeholder() -> Column:
    """Return whether ``product_name`` is a placeholder."""
    return col("product_name").startswith(PLACEHOLDER_PREFIX)


def _product_url(prefix: str) -> Column:
    return concat(lit(prefix), "asin")


def _with_status_and_title(responses: DataFrame) -> DataFrame:
    """Add each lookup's ``status`` and ``title``. The title is null unless the lookup returned a valid one."""
    error = col("error")
    http_status = col("http_status")
    body, result, detail, title = map(col, ("_body", "_result", "_detail", "_title"))
    titles = (value_at(detail, f"$.{key}") for key in TITLE_KEYS)
    status = (
        when(error == "connection", "connection_error")
        .when(error.isNotNull() | http_status.isNull(), "unexpected_error")
        .when(
            http_status != 200, concat(lit("http_error_"), http_status.cast("string"))
        )
        .when(body.isNull(), "connection_error")
        .when(
            ~is_object(body) | (result.isNotNull() & ~is_object(result)),
            "unexpected_error",
        )
        .when(is_blank(detail), "no_details")
        .when(~is_object(detail) | (json_kind(title) != "STRING"), "unexpected_error")
        .otherwise("success")
    )
    return (
        with_json_value(responses, "body", "_body")
        .withColumns(
            {
                "_result": value_at(body, "$.result"),
                "_detail": value_at(body, "$.result.detail"),
            }
        )
        .withColumn(
            "_title",
            coalesce(*(when(~is_blank(candidate), candidate) for candidate in titles)),
        )
        .withColumn("status", status)
        .withColumn("title", when(col("status") == "success", title.cast("string")))
        .drop("_body", "_result", "_detail", "_title")
    )


def parse_product_responses(
    responses: DataFrame, url_prefix: str = URL_PREFIX
) -> DataFrame:
    """Replace each response's ``http_status``, ``error`` and ``body`` with ``product_name``, ``url`` and ``status``.

    No response is dropped: each failure type maps to a status and a placeholder name. A body that is not complete
    JSON is treated as a connection error, and JSON with the wrong structure as an unexpected error.
    """
    status = col("status")
    placeholder = (
        when(status == "success", NO_TITLE)
        .when(status == "no_details", NO_DETAILS)
        .when(status == "connection_error", CONNECTION_ERROR)
        .when(status == "unexpected_error", UNEXPECTED_ERROR)
        .otherwise(format_string(HTTP_ERROR, "http_status"))
    )
    return _with_status_and_title(responses).select(
        *responses.drop("http_status", "error", "body").columns,
        coalesce("title", placeholder).alias("product_name"),
        _product_url(url_prefix).alias("url"),
        status,
    )


def _prefilter_responses(responses: DataFrame, product_ids: DataFrame) -> DataFrame:
    """Filter responses to ``product_ids`` before parsing or shuffling bodies, if the IDs can be broadcast."""
    return (
        responses.join(broadcast(product_ids), "asin", "left_semi")
        if fits_broadcast(product_ids)
        else responses
    )


def resolve_names(
    product_ids: DataFrame, responses: DataFrame, url_prefix: str = URL_PREFIX
) -> DataFrame:
    """Resolve each of the distinct ``product_ids`` from its latest response, even a failed one. Omit IDs with none."""
    latest_responses = first_per_group(
        _prefilter_responses(responses, product_ids), ["asin"], latest_first()
    ).join(product_ids, "asin")
    return parse_product_responses(latest_responses, url_prefix).select(*NAME_COLUMNS)


def filter_to_products(df: DataFrame, products: DataFrame, max_rows: int) -> DataFrame:
    """Semi-join a large table to ``products`` (at most ``max_rows`` rows), broadcast if small to avoid a shuffle."""
    return df.join(
        broadcast_if_small(products.select("asin"), max_rows), "asin", "left_semi"
    )


def with_names(
    products: DataFrame, names: DataFrame, max_rows: int, url_prefix: str = URL_PREFIX
) -> DataFrame:
    """Left-join names to ``products`` (at most ``max_rows`` rows). Unmatched products get status ``missing``."""
    matched_names = broadcast_if_small(
        filter_to_products(names, products, max_rows), max_rows
    )
    return products.join(matched_names, "asin", "left").select(
        *products.columns,
        "product_name",
        coalesce("url", _product_url(url_prefix)).alias("url"),
        coalesce("status", lit("missing")).alias("status"),
    )


def missing_product_names(reviews: DataFrame, names: DataFrame) -> DataFrame:
    """Return reviewed products that were never looked up, with review counts for prioritizing lookups."""
    return exclude_keys(
        reviews.groupBy("asin").agg(review_count()), names.select("asin")
    )


def find_name_repairs(names: DataFrame, responses: DataFrame) -> DataFrame:
    """Return ``asin`` and the latest valid ``title`` for each failed entry in ``names`` that has one in ``responses``."""
    title, fallback = (
        value_at(col("_body"), f"$.result.detail.{key}") for key in TITLE_KEYS
    )
    failed_ids = names.filter(col("status") != "success").select("asin")
    ok_responses = _prefilter_responses(responses, failed_ids).filter(
        col("error").isNull() & (col("http_status") == 200)
    )
    valid_titles = (
        with_json_value(ok_responses, "body", "_body")
        .withColumn("title", when(is_blank(title), fallback).otherwise(title))
        .filter(json_kind(col("title")) == "STRING")
        .select("asin", "fetched_at", "response_id", col("title").cast("string"))
        .filter(col("title") != "")
    )
    return (
        first_per_group(valid_titles, ["asin"], latest_first())
        .join(failed_ids, "asin")
        .select("asin", "title")
    )


def name_coverage(reviews: DataFrame, names: DataFrame) -> DataFrame:
    """Return the number of reviewed products and share of all reviews per lookup status, including ``missing``."""
    return (
        reviews.groupBy("asin")
        .count()
        .join(names, "asin", "left")
        .groupBy(coalesce("status", lit("missing")).alias("status"))
        .agg(
            count("*").alias("product_count"),
            count_if(is_placeholder()).alias("placeholder_count"),
            F.sum("count").alias("review_count"),
        )
        .withColumn(
            "review_share",
            col("review_count") / F.sum("review_count").over(Window.partitionBy()),
        )
    )
