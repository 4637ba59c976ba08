"""Explicit input schemas. They avoid a schema inference pass and keep all-digit IDs as strings."""

REVIEW = (
    "asin string, reviewerID string, overall double, reviewText string, summary string, "
    "unixReviewTime bigint, verified boolean, vote string, helpful array<bigint>"
)
REVIEW_LINE = "line_id bigint, file_name string, raw_line string"
REJECTED_LINE = f"{REVIEW_LINE}, outcome string"
DELIVERY = f"delivery_id bigint, received_at timestamp_ntz, {REVIEW}"
PRODUCT_RESPONSE = "response_id bigint, asin string, fetched_at timestamp_ntz, http_status int, error string, body string"
PRODUCT_NAME = "asin string, product_name string, url string, status string"
CATALOG_ENTRY = "asin string, title string, platform string"

TABLES = {
    "reviews": REVIEW,
    "review_lines": REVIEW_LINE,
    "review_feed": DELIVERY,
    "product_responses": PRODUCT_RESPONSE,
    "product_names": PRODUCT_NAME,
    "product_catalog": CATALOG_ENTRY,
}


def select_review_schema(*field_names: str) -> str:
    """Return the review schema pruned to the given fields, which speeds up JSON parsing."""
    field_types = dict(field.split() for field in REVIEW.split(","))
    return ", ".join(f"{name} {field_types[name]}" for name in field_names)
