"""Review volume and ratings over time."""

from pyspark.sql import DataFrame, SparkSession

from starloom.operators import activity
from starloom.queries.common import (
    KEPT_REVIEWS_SQL,
    MEAN_RATING_SQL,
    load_prepared_reviews,
)


def yearly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count and mean rating per year."""
    return activity.yearly_activity(load_prepared_reviews(spark, data_dir))


YEARLY_ACTIVITY_SQL = f"""
SELECT year(review_date)::INT AS year, count(*) AS review_count, {MEAN_RATING_SQL} AS avg_rating
FROM {KEPT_REVIEWS_SQL} WHERE review_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count and mean rating per month of the year, across all years."""
    return activity.monthly_activity(load_prepared_reviews(spark, data_dir))


MONTHLY_ACTIVITY_SQL = f"""
SELECT month(review_date)::INT AS month, count(*) AS review_count, {MEAN_RATING_SQL} AS avg_rating
FROM {KEPT_REVIEWS_SQL} WHERE review_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def day_of_week_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count and mean rating per day of the week."""
    return activity.day_of_week_analysis(load_prepared_reviews(spark, data_dir))


DAY_OF_WEEK_ANALYSIS_SQL = f"""
SELECT (dayofweek(review_date) + 1)::INT AS day_of_week, count(*) AS review_count, {MEAN_RATING_SQL} AS avg_rating
FROM {KEPT_REVIEWS_SQL} GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled monthly time series of review count and mean rating, with trailing 12-month metrics."""
    return activity.monthly_rating_trend(load_prepared_reviews(spark, data_dir))


MONTHLY_RATING_TREND_SQL = f"""
WITH dated AS (SELECT date_trunc('month', review_date)::DATE AS month_start, overall FROM {KEPT_REVIEWS_SQL}),
calendar AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start FROM dated
),
months AS (
    SELECT month_start, count(overall) AS n, sum(overall) AS total
    FROM calendar LEFT JOIN dated USING (month_start) GROUP BY month_start
)
SELECT month_start, n AS review_count, total / n AS avg_rating, (sum(n) OVER w)::BIGINT AS trailing_count,
       sum(total) OVER w / sum(n) OVER w AS trailing_avg, lag(n, 12) OVER (ORDER BY month_start) AS prior_year_count
FROM months WINDOW w AS (ORDER BY month_start ROWS 11 PRECEDING)
"""

_PRODUCT_DAYS_SQL = f"""(
    SELECT asin, review_date, count(*) AS n, sum(overall) AS total, count(*) FILTER (NOT verified) AS unverified,
           sum(overall * overall) AS squares
    FROM {KEPT_REVIEWS_SQL} WHERE review_date IS NOT NULL GROUP BY asin, review_date
)"""


def product_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative and rolling 90-day mean rating per product and review date."""
    return activity.product_rating_history(load_prepared_reviews(spark, data_dir))


PRODUCT_RATING_HISTORY_SQL = f"""
SELECT asin, review_date, n AS day_count, (sum(n) OVER so_far)::BIGINT AS running_count,
       sum(total) OVER so_far / sum(n) OVER so_far AS running_avg,
       sum(total) OVER recent / sum(n) OVER recent AS recent_avg
FROM {_PRODUCT_DAYS_SQL}
WINDOW so_far AS (PARTITION BY asin ORDER BY review_date),
       recent AS (PARTITION BY asin ORDER BY review_date RANGE INTERVAL 89 DAYS PRECEDING)
"""


def rating_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with a statistically significant mean rating shift of at least one star, and the shift date."""
    return activity.detect_rating_shifts(load_prepared_reviews(spark, data_dir))


RATING_SHIFTS_SQL = f"""
WITH cuts AS (
    SELECT asin, review_date AS shift_date, (sum(n) OVER earlier)::BIGINT AS count_before,
           sum(total) OVER earlier / count_before AS avg_before, (sum(n) OVER later)::BIGINT AS count_after,
           sum(total) OVER later / count_after AS avg_after, avg_after - avg_before AS shift,
           (sum(squares) OVER whole - sum(total) OVER whole ** 2 / sum(n) OVER whole)
               / (sum(n) OVER whole - 1) AS variance
    FROM {_PRODUCT_DAYS_SQL}
    WINDOW earlier AS (PARTITION BY asin ORDER BY review_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           later AS (PARTITION BY asin ORDER BY review_date DESC), whole AS (PARTITION BY asin)
),
best AS (
    SELECT *, shift / sqrt(variance / count_before + variance / count_after) AS z_score,
           count(*) OVER (PARTITION BY asin) * 2 * exp(-z_score * z_score / 2)
               / abs(z_score) / sqrt(2 * pi()) AS p_value
    FROM cuts WHERE count_before >= 10 AND count_after >= 10 AND variance > 0
    QUALIFY row_number() OVER (PARTITION BY asin ORDER BY round(abs(z_score), 9) DESC, shift_date) = 1
)
SELECT * EXCLUDE (variance) FROM best WHERE abs(shift) >= 1 AND p_value <= 0.01
"""


def review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days when a product received at least five reviews and at least five times its prior 30-day daily mean."""
    return activity.review_bursts(load_prepared_reviews(spark, data_dir))


REVIEW_BURSTS_SQL = f"""
SELECT asin, review_date, n AS day_count, total / n AS day_avg, unverified AS unverified_count,
       coalesce(sum(n) OVER earlier, 0)::BIGINT AS prior_count,
       sum(total) OVER earlier / sum(n) OVER earlier AS prior_avg
FROM {_PRODUCT_DAYS_SQL}
WINDOW earlier AS (
    PARTITION BY asin ORDER BY review_date RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
)
QUALIFY n >= 5 AND 6 * n >= prior_count
"""
