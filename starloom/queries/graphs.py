"""Analyses of the bipartite reviewer-product graph."""

from pyspark.sql import DataFrame, SparkSession

from starloom.jobs.screening import ScreenedReviews
from starloom.operators import adjusted_ratings, affinity
from starloom.plans.scratch import create_scratch_folder
from starloom.queries.activity import REVIEW_BURSTS_SQL
from starloom.queries.common import (
    KEPT_REVIEWS_SQL,
    MEAN_RATING_SQL,
    load_prepared_reviews,
    rounded_sql,
)
from starloom.sources.tables import read_table

_SIGNED_SQL = f"signed AS MATERIALIZED (SELECT * FROM {KEPT_REVIEWS_SQL} WHERE reviewerID IS NOT NULL)"

_SHARED_REVIEWERS_SQL = f"""
{_SIGNED_SQL},
audiences AS (SELECT *, count(*) OVER (PARTITION BY asin) AS size FROM (SELECT DISTINCT asin, reviewerID FROM signed)),
pairs AS (
    SELECT l.asin AS a, r.asin AS b, l.size * r.size AS sizes, count(*) AS shared
    FROM audiences l JOIN audiences r ON l.reviewerID = r.reviewerID AND l.asin <> r.asin
    GROUP BY 1, 2, 3 HAVING count(*) >= 2
)"""

_COMPONENTS_SQL = """
labels(node, label) USING KEY (node) AS (
    SELECT DISTINCT a, a FROM links
    UNION ALL
    SELECT links.b, min(changed.label)
    FROM labels changed JOIN links ON links.a = changed.node JOIN recurring.labels known ON known.node = links.b
    WHERE changed.label < known.label GROUP BY links.b
)"""


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar products for each product, by cosine similarity of their reviewer sets."""
    return affinity.similar_products(load_prepared_reviews(spark, data_dir))


SIMILAR_PRODUCTS_SQL = f"""
WITH {_SHARED_REVIEWERS_SQL}
SELECT a AS asin,
       (row_number() OVER (PARTITION BY a ORDER BY {rounded_sql("shared / sqrt(sizes)", 6)} DESC, shared DESC, b))::INT
           AS rank,
       b AS similar_asin, shared AS shared_reviewers, shared / sqrt(sizes) AS similarity
FROM pairs QUALIFY rank <= 10
"""


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into families: connected components of products linked by high reviewer overlap."""
    return affinity.find_product_families(load_prepared_reviews(spark, data_dir))


PRODUCT_FAMILIES_SQL = f"""
WITH RECURSIVE {_SHARED_REVIEWERS_SQL},
links AS MATERIALIZED (SELECT a, b FROM pairs WHERE 25 * shared * shared >= sizes), {_COMPONENTS_SQL}
SELECT asin, coalesce(label, asin) AS family_id, count(*) OVER (PARTITION BY coalesce(label, asin)) AS family_size
FROM (SELECT DISTINCT asin FROM signed) LEFT JOIN labels ON node = asin
"""


def reviewer_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts that repeatedly give the same products the same rating on the same day."""
    return affinity.reviewer_rings(load_prepared_reviews(spark, data_dir))


_RING_LINKS_SQL = f"""
{_SIGNED_SQL},
acts AS (SELECT DISTINCT reviewerID, asin, overall, review_date FROM signed),
links AS MATERIALIZED (
    SELECT l.reviewerID AS a, r.reviewerID AS b FROM acts l JOIN acts r USING (asin, overall, review_date)
    WHERE l.reviewerID <> r.reviewerID GROUP BY 1, 2 HAVING count(DISTINCT asin) >= 3
)"""

REVIEWER_RINGS_SQL = f"""
WITH RECURSIVE {_RING_LINKS_SQL}, {_COMPONENTS_SQL}
SELECT node AS reviewerID, label AS ring_id, count(*) OVER (PARTITION BY label) AS ring_size, count(*) AS link_count
FROM labels JOIN links ON a = node GROUP BY node, label
"""


def screen_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine ring and burst reviews, store the rest, and return the impact on product scores and ranks."""
    screened_reviews = ScreenedReviews(spark, create_scratch_folder(spark, "screened"))
    screened_reviews.screen(read_table(spark, data_dir, "reviews"))
    return screened_reviews.impact()


def _product_ranks_sql(from_clause: str) -> str:
    return f"""(
        SELECT asin, (row_number() OVER (ORDER BY {MEAN_RATING_SQL} DESC, count(*) DESC, asin))::INT AS place
        FROM {from_clause} GROUP BY asin HAVING count(*) >= 10 QUALIFY place <= 1000
    )"""


SCREEN_REVIEWS_JOB_SQL = f"""
WITH {_RING_LINKS_SQL},
ring_acts AS (
    SELECT DISTINCT l.*, true AS in_ring
    FROM acts l JOIN acts r USING (asin, overall, review_date) JOIN links ON a = l.reviewerID AND b = r.reviewerID
),
judged AS MATERIALIZED (
    SELECT asin, overall, CASE WHEN in_ring THEN 'ring' WHEN day_count > 0 AND NOT verified THEN 'burst' END AS reason
    FROM {KEPT_REVIEWS_SQL} LEFT JOIN ring_acts USING (reviewerID, asin, overall, review_date)
    LEFT JOIN ({REVIEW_BURSTS_SQL}) USING (asin, review_date)
)
SELECT asin, count(*) AS review_count, avg(overall) AS avg_score, count(*) FILTER (reason = 'ring') AS ring_count,
       count(*) FILTER (reason = 'burst') AS burst_count, avg(overall) FILTER (reason IS NULL) AS screened_score,
       min(earlier.place) AS rank_before, min(later.place) AS rank_after
FROM judged LEFT JOIN {_product_ranks_sql("judged")} earlier USING (asin)
LEFT JOIN {_product_ranks_sql("judged WHERE reason IS NULL")} later USING (asin)
GROUP BY asin
"""


def _alternating_sql(
    initial_value: int, product_update: str, reviewer_update: str, result_expr: str
) -> str:
    iteration_ctes = ", ".join(
        f"""p{i} AS (SELECT asin, {product_update} AS v FROM rated JOIN r{i - 1} USING (reviewerID) GROUP BY asin),
        r{i} AS (SELECT reviewerID, {reviewer_update} AS v FROM rated JOIN p{i} USING (asin) GROUP BY reviewerID)"""
        for i in range(1, 11)
    )
    return f"""
    WITH {_SIGNED_SQL},
    rated AS MATERIALIZED (SELECT asin, reviewerID, overall, avg(overall) OVER () AS m FROM signed),
    r0 AS (SELECT DISTINCT reviewerID, {initial_value}::DOUBLE AS v FROM rated), {iteration_ctes}
    SELECT asin, count(*) AS review_count, avg(overall) AS avg_rating, {result_expr}
    FROM rated JOIN p10 USING (asin) GROUP BY asin, m, v
    """


def debiased_product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's rating, adjusted for reviewer bias."""
    return adjusted_ratings.debiased_product_ratings(
        load_prepared_reviews(spark, data_dir)
    )


_OFFSET_SQL = "sum(overall - m - v) / (count(*) + 5)"
DEBIASED_PRODUCT_RATINGS_SQL = _alternating_sql(
    0, _OFFSET_SQL, _OFFSET_SQL, "m + v AS adjusted_rating"
)


def trust_weighted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product ratings that downweight reviewers who consistently deviate from the consensus."""
    return adjusted_ratings.trust_weighted_ratings(
        load_prepared_reviews(spark, data_dir)
    )


TRUST_WEIGHTED_RATINGS_SQL = _alternating_sql(
    1,
    "sum(v * overall) / sum(v)",
    "1 / (1 + avg((overall - v) ** 2))",
    "v AS trusted_rating",
)
