"""Exact quantiles computed from a histogram, so cost scales with the number of distinct values rather than rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def histogram_quantiles(
    histogram_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    *aggs: Column
) -> DataFrame:
    """Compute the extra aggregates ``aggs`` and one column per named quantile for each group.

    ``histogram_df`` has one row per group and ``value_col`` value, with its ``count``. The p-quantile of n sorted
    values is at position p * (n - 1), linearly interpolated between the adjacent values.
    """
    window = Window.partitionBy(*group_cols)
    cumulative_df = histogram_df.withColumns(
        {
            "_through": F.sum("count").over(window.orderBy(value_col)),
            "_total": F.sum("count").over(window),
        }
    )

    def quantile(probability: float) -> Column:
        position = (col("_total") - 1) * probability
        lower = F.min(when(col("_through") > floor(position), col(value_col)))
        upper = F.min(when(col("_through") > ceil(position), col(value_col)))
        return lower + (upper - lower) * F.max(position - floor(position))

    return cumulative_df.groupBy(*group_cols).agg(
        *aggs, *(quantile(p).alias(name) for name, p in quantiles.items())
    )
