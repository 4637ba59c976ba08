"""Product name queries. Jobs use a plain JSON name cache seeded from the ``product_names`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from starloom.jobs import names as name_jobs
from starloom.operators import names
from starloom.plans.scratch import create_scratch_folder
from starloom.queries.common import KEPT_REVIEWS_SQL, load_prepared_reviews
from starloom.queries.rankings import TOP_RATED_GAMES_SQL, TOP_REVIEWED_GAMES_SQL
from starloom.reports import get_report
from starloom.sources.name_cache import NameCache, export_names
from starloom.sources.report_store import ReportStore
from starloom.sources.tables import read_table


def _create_name_cache(
    spark: SparkSession, data_dir: str, layout: str = "lines"
) -> NameCache:
    path = f"{create_scratch_folder(spark, 'names')}/cache"
    export_names(read_table(spark, data_dir, "product_names"), path, layout)
    return NameCache(spark, path)


def _with_previous_status(cache: NameCache, data_dir: str) -> DataFrame:
    previous_df = read_table(cache.spark, data_dir, "product_names").select(
        "asin", col("status").alias("earlier_status")
    )
    return cache.read().join(previous_df, "asin", "left")


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_responses")


def _store_rankings(
    spark: SparkSession, data_dir: str, *ranking_names: str
) -> ReportStore:
    store = ReportStore(spark, create_scratch_folder(spark, "reports"))
    for ranking_name in ranking_names:
        store.write(
            ranking_name,
            get_report(ranking_name).compute(load_prepared_reviews(spark, data_dir)),
        )
    return store


def parse_product_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each lookup response into a product name, URL and status."""
    return names.parse_product_responses(_read_responses(spark, data_dir)).drop(
        "fetched_at"
    )


def _blank_sql(json_path: str) -> str:
    return f"""coalesce((j -> '{json_path}')::VARCHAR IN ('null', 'false', '0', '0.0', '-0.0', '""', '[]', '{{}}'), true)"""


_TITLE = "$.result.detail.title"
_FALLBACK = "$.result.detail.title_excluding_variant_name"
_JSON_RESPONSES_SQL = "(SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM product_responses)"

PARSED_RESPONSES_SQL = f"""(
    SELECT response_id, asin, fetched_at,
           CASE status WHEN 'success' THEN coalesce(title ->> '$', 'N/A - Título no encontrado')
                       WHEN 'no_details' THEN 'N/A - Detalles no encontrados'
                       WHEN 'connection_error' THEN 'N/A - Error de conexión'
                       WHEN 'unexpected_error' THEN 'N/A - Error inesperado'
                       ELSE 'N/A - Error ' || http_status END AS product_name,
           'https://shop.example/dp/' || asin AS url, status
    FROM (
        SELECT *, CASE WHEN NOT {_blank_sql(_TITLE)} THEN j -> '{_TITLE}'
                       WHEN NOT {_blank_sql(_FALLBACK)} THEN j -> '{_FALLBACK}' END AS title,
               CASE WHEN error = 'connection' THEN 'connection_error'
                    WHEN error IS NOT NULL OR http_status IS NULL THEN 'unexpected_error'
                    WHEN http_status <> 200 THEN 'http_error_' || http_status
                    WHEN j IS NULL THEN 'connection_error'
                    WHEN json_type(j) <> 'OBJECT' OR json_type(j, '$.result') <> 'OBJECT' THEN 'unexpected_error'
                    WHEN {_blank_sql("$.result.detail")} THEN 'no_details'
                    WHEN json_type(j, '$.result.detail') <> 'OBJECT' THEN 'unexpected_error'
                    WHEN json_type(title) <> 'VARCHAR' THEN 'unexpected_error'
                    ELSE 'success' END AS status
        FROM {_JSON_RESPONSES_SQL}
    )
)"""

PARSE_PRODUCT_RESPONSES_SQL = (
    f"SELECT * EXCLUDE (fetched_at) FROM {PARSED_RESPONSES_SQL}"
)

_KNOWN_NAMES_SQL = f"""(
    SELECT *, 'stored' AS origin FROM product_names
    UNION ALL
    SELECT asin, product_name, url, status, 'added' FROM {PARSED_RESPONSES_SQL} ANTI JOIN product_names USING (asin)
    QUALIFY row_number() OVER (PARTITION BY asin ORDER BY fetched_at DESC, response_id DESC) = 1
)"""


def _build_named_ranking(
    spark: SparkSession, data_dir: str, ranking_name: str
) -> DataFrame:
    store = _store_rankings(spark, data_dir, ranking_name)
    return name_jobs.get_ranking_with_names(
        store,
        ranking_name,
        _create_name_cache(spark, data_dir),
        _read_responses(spark, data_dir),
    )


def _named_ranking_sql(ranking_sql: str) -> str:
    return f"""
    SELECT rank, asin, product_name, coalesce(url, 'https://shop.example/dp/' || asin) AS url,
           coalesce(status, 'missing') AS status
    FROM (SELECT (row_number() OVER ())::INT AS rank, asin FROM ({ranking_sql})) LEFT JOIN {_KNOWN_NAMES_SQL} USING (asin)
    WHERE rank <= 5
    """


def top_reviewed_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most-reviewed products with their names, using lookup responses on a cache miss."""
    return _build_named_ranking(spark, data_dir, "top_reviewed_games")


TOP_REVIEWED_NAMES_SQL = _named_ranking_sql(TOP_REVIEWED_GAMES_SQL)


def top_rated_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five top-rated products with their names, using lookup responses on a cache miss."""
    return _build_named_ranking(spark, data_dir, "top_rated_games")


TOP_RATED_NAMES_SQL = _named_ranking_sql(TOP_RATED_GAMES_SQL)


def all_with_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most-reviewed and five top-rated products with their names."""
    store = _store_rankings(spark, data_dir, *name_jobs.RANKING_BY_LIST.values())
    return name_jobs.get_top_lists_with_names(
        store, _create_name_cache(spark, data_dir), _read_responses(spark, data_dir)
    )


ALL_WITH_NAMES_SQL = f"""
SELECT 'top_reviewed' AS list_name, * FROM ({TOP_REVIEWED_NAMES_SQL})
UNION ALL
SELECT 'top_rated', * FROM ({TOP_RATED_NAMES_SQL})
"""


def missing_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviewed products that have no cached name and still need a lookup."""
    return names.missing_product_names(
        load_prepared_reviews(spark, data_dir),
        read_table(spark, data_dir, "product_names"),
    )


MISSING_PRODUCT_NAMES_SQL = f"""
SELECT asin, count(*) AS review_count FROM {KEPT_REVIEWS_SQL} ANTI JOIN product_names USING (asin) GROUP BY asin
"""


def refresh_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add missing names of reviewed products to the cache; ``origin`` marks each row as stored or added."""
    cache = _create_name_cache(spark, data_dir)
    name_jobs.refresh_names(
        cache, load_prepared_reviews(spark, data_dir), _read_responses(spark, data_dir)
    )
    origin = when(col("earlier_status").isNull(), "added").otherwise("stored")
    return _with_previous_status(cache, data_dir).select(
        *names.NAME_COLUMNS, origin.alias("origin")
    )


REFRESH_PRODUCT_NAMES_SQL = f"""
SELECT * FROM {_KNOWN_NAMES_SQL} WHERE origin = 'stored' OR asin IN (SELECT asin FROM {KEPT_REVIEWS_SQL})
"""


def retry_failed_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update failed cache entries from lookups that returned a valid title, and flag the repaired rows."""
    cache = _create_name_cache(spark, data_dir)
    name_jobs.retry_failed_names(cache, _read_responses(spark, data_dir))
    is_repaired = col("status") != col("earlier_status")
    return _with_previous_status(cache, data_dir).select(
        *names.NAME_COLUMNS, is_repaired.alias("repaired")
    )


def _repaired_sql(table: str) -> str:
    return f"""
    WITH titles AS (
        SELECT asin, title ->> '$' AS title
        FROM (
            SELECT *, if({_blank_sql(_TITLE)}, json_extract(j, '{_FALLBACK}'), json_extract(j, '{_TITLE}')) AS title
            FROM {_JSON_RESPONSES_SQL} WHERE error IS NULL AND http_status = 200
        ) r
        WHERE json_type(r.title) = 'VARCHAR' AND (r.title ->> '$') <> ''
        QUALIFY row_number() OVER (PARTITION BY asin ORDER BY fetched_at DESC, response_id DESC) = 1
    )
    SELECT n.asin, coalesce(title, product_name) AS product_name, url, if(title IS NULL, n.status, 'success') AS status,
           title IS NOT NULL AS repaired
    FROM {table} n LEFT JOIN titles t ON n.asin = t.asin AND n.status <> 'success'
    """


RETRY_FAILED_NAMES_SQL = _repaired_sql("product_names")


def adopt_name_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all name maintenance jobs on an externally written JSON array cache and on a JSON Lines cache."""
    store = _store_rankings(spark, data_dir, *name_jobs.RANKING_BY_LIST.values())
    responses_df = _read_responses(spark, data_dir)
    previous_status = col("earlier_status")
    origin = (
        when(previous_status.isNull(), "added")
        .when(previous_status != col("status"), "repaired")
        .otherwise("kept")
    )

    def run_cache_maintenance(layout: str) -> DataFrame:
        cache = _create_name_cache(spark, data_dir, layout)
        name_jobs.get_top_lists_with_names(store, cache, responses_df)
        name_jobs.refresh_names(
            cache, load_prepared_reviews(spark, data_dir), responses_df
        )
        name_jobs.retry_failed_names(cache, responses_df)
        columns = (
            lit(layout).alias("layout"),
            *names.NAME_COLUMNS,
            origin.alias("origin"),
        )
        return _with_previous_status(cache, data_dir).select(*columns)

    return run_cache_maintenance("array").union(run_cache_maintenance("lines"))


ADOPT_NAME_CACHE_SQL = f"""
SELECT unnest(['array', 'lines']) AS layout, * EXCLUDE (repaired),
       CASE WHEN asin NOT IN (SELECT asin FROM product_names) THEN 'added'
            WHEN repaired THEN 'repaired' ELSE 'kept' END AS origin
FROM ({_repaired_sql(f"({REFRESH_PRODUCT_NAMES_SQL})")})
"""


def name_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviewed products and their reviews by name lookup status, including products not yet looked up."""
    return names.name_coverage(
        load_prepared_reviews(spark, data_dir),
        read_table(spark, data_dir, "product_names"),
    )


NAME_COVERAGE_SQL = f"""
SELECT coalesce(n.status, 'missing') AS status, count(DISTINCT asin) AS product_count,
       count(DISTINCT asin) FILTER (starts_with(product_name, 'N/A - ')) AS placeholder_count, count(*) AS review_count,
       count(*) / sum(count(*)) OVER () AS review_share
FROM {KEPT_REVIEWS_SQL} LEFT JOIN product_names n USING (asin) GROUP BY 1
"""
