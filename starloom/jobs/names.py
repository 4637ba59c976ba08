"""Maintain the product name cache and enrich stored rankings with product names.

The cache is keyed by product, so it stays valid when rankings or list lengths change. ``responses`` is a log of
previously fetched lookup responses; this module does not call any web service.
"""

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, coalesce, col, lit, when

from starloom.operators.names import (
    NAME_COLUMNS,
    URL_PREFIX,
    find_name_repairs,
    resolve_names,
    filter_to_products,
    with_names,
)
from starloom.plans.ranking import first_per_group, with_row_number, top_n
from starloom.plans.scratch import cached, materialize, materialized
from starloom.plans.skew import exclude_keys
from starloom.reports import get_report
from starloom.sources.name_cache import NameCache, read_product_names
from starloom.sources.report_store import ReportStore

logger = logging.getLogger(__name__)

LIST_LENGTH = 5
RANKING_BY_LIST = {"top_reviewed": "top_reviewed_games", "top_rated": "top_rated_games"}


def _add_to_cache(cache: NameCache, names: DataFrame) -> int:
    with cached(names):
        added_count = names.count()
        if added_count:
            cache.append(names.hint("rebalance"))
    logger.info("added %d names to %s", added_count, cache.path)
    return added_count


def import_names(cache: NameCache, path: str) -> int:
    """Import uncached names from a JSON file or directory and return the number added."""
    successes_first = [col("status") != "success", *map(col, NAME_COLUMNS[1:])]
    names = first_per_group(
        read_product_names(cache.spark, path).dropna(subset="asin"),
        ["asin"],
        successes_first,
    )
    return _add_to_cache(cache, exclude_keys(names, cache.read().select("asin")))


def refresh_names(
    cache: NameCache,
    reviews: DataFrame,
    responses: DataFrame,
    url_prefix: str = URL_PREFIX,
) -> int:
    """Cache lookup results for uncached reviewed products and return the number added. Existing rows are unchanged."""
    uncached_ids = exclude_keys(
        reviews.select("asin").distinct(), cache.read().select("asin")
    )
    # Materialize the ids so their size is known. A routine refresh has few of them, so most responses are skipped.
    with materialized(uncached_ids, "uncached-ids") as ids:
        return _add_to_cache(cache, resolve_names(ids, responses, url_prefix))


def retry_failed_names(cache: NameCache, responses: DataFrame) -> int:
    """Update failed cache entries with titles from successful lookups and return the number repaired."""
    names = cache.read()
    with cached(find_name_repairs(names, responses)) as repairs:
        repaired_count = repairs.count()
        if repaired_count:
            status = when(col("title").isNotNull(), "success").otherwise(col("status"))
            updates = {
                "product_name": coalesce("title", "product_name"),
                "status": status,
            }
            cache.replace(
                names.join(repairs, "asin", "left")
                .withColumns(updates)
                .select(*NAME_COLUMNS)
            )
    logger.info("repaired %d names in %s", repaired_count, cache.path)
    return repaired_count


def get_top_products(
    store: ReportStore, ranking: str, limit: int = LIST_LENGTH
) -> DataFrame:
    """Return ``rank`` and ``asin`` for the top ``limit`` products in a stored ranking."""
    return with_row_number(
        store.read(ranking, limit), get_report(ranking).order()
    ).select("rank", "asin")


def _enrich_with_names(
    top_products: DataFrame,
    max_rows: int,
    cache: NameCache,
    responses: DataFrame,
    url_prefix: str,
) -> DataFrame:
    ids = top_products.select("asin").distinct()
    uncached_ids = ids.join(
        filter_to_products(cache.read(), ids, max_rows), "asin", "left_anti"
    )
    _add_to_cache(cache, resolve_names(uncached_ids, responses, url_prefix))
    enriched_df = with_names(top_products, cache.read(), max_rows, url_prefix)
    # Materialize the result so it stays readable if a later repair rewrites the cache.
    return top_n(
        materialize(enriched_df, "named-list"),
        [asc(column) for column in top_products.columns],
        max_rows,
    )


def get_ranking_with_names(
    store: ReportStore,
    ranking: str,
    cache: NameCache,
    responses: DataFrame,
    limit: int = LIST_LENGTH,
    url_prefix: str = URL_PREFIX,
) -> DataFrame:
    """Return a stored ranking's top products with their names. New lookup results, including failures, are cached."""
    return _enrich_with_names(
        get_top_products(store, ranking, limit), limit, cache, responses, url_prefix
    )


def get_top_lists_with_names(
    store: ReportStore,
    cache: NameCache,
    responses: DataFrame,
    limit: int = LIST_LENGTH,
    url_prefix: str = URL_PREFIX,
) -> DataFrame:
    """Return the most-reviewed and top-rated products with their names. Missing rankings contribute no rows."""
    stored_reports = store.names()
    ranking_dfs = (
        get_top_products(store, ranking, limit).withColumn("list_name", lit(list_name))
        for list_name, ranking in RANKING_BY_LIST.items()
        if ranking in stored_reports
    )
    empty_df = store.spark.createDataFrame(
        [], "list_name string, rank int, asin string"
    ).limit(0)
    top_products = reduce(DataFrame.unionByName, ranking_dfs, empty_df)
    return _enrich_with_names(
        top_products, limit * len(RANKING_BY_LIST), cache, responses, url_prefix
    )
