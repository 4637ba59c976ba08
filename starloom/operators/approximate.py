"""Approximate aggregations using fixed-size sketches, for inputs where exact results would shuffle too much data.

Each task builds its own sketches. They are merged in groups before the final merge, so that no task has to read one
sketch per input split.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    kll_sketch_merge_bigint,
    lit,
    map_from_arrays,
    when,
    xxhash64,
    zeroifnull,
)

from starloom.functions.ratings import review_count
from starloom.functions.text import words
from starloom.operators.prepare import filter_dated_reviews, signed
from starloom.operators.words import select_texts_with_band
from starloom.plans.skew import MERGE_GROUPS, skew_aware_join, merge_group

LENGTH_PERCENTS = (25, 50, 75, 90, 99)

# A HyperLogLog sketch with 2**k registers has a standard error of 1.04 / 2**(k/2): 0.4% and 0.8% respectively.
_GLOBAL_REGISTER_BITS = 16
_MONTHLY_REGISTER_BITS = 14
_QUANTILE_SKETCH_SIZE = 4_096


def _distinct_sketch(register_bits: int, *columns: str) -> Column:
    """Build an HLL sketch of rows whose last column is non-null. Values are hashed since sketches skip empty strings."""
    return hll_sketch_agg(
        when(col(columns[-1]).isNotNull(), xxhash64(*columns)), register_bits
    )


def _distinct_estimate(sketch_column: str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch_column))


def approx_global_statistics(reviews: DataFrame) -> DataFrame:
    """Return one row with the exact review count and approximate distinct product, reviewer and pair counts."""
    columns_by_metric = {
        "unique_products": ["asin"],
        "unique_reviewers": ["reviewerID"],
        "unique_pairs": ["asin", "reviewerID"],
    }
    sketches = (
        _distinct_sketch(_GLOBAL_REGISTER_BITS, *columns).alias(name)
        for name, columns in columns_by_metric.items()
    )
    return (
        reviews.withColumn("merge_group", merge_group())
        .groupBy("merge_group")
        .agg(review_count(), *sketches)
        .agg(
            zeroifnull(F.sum("review_count")).alias("total_reviews"),
            *(_distinct_estimate(name).alias(name) for name in columns_by_metric),
        )
    )


def monthly_reach_summaries(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the review count and an HLL sketch of reviewers (at most 17 kB) per platform and calendar month."""
    platforms = catalog.filter(col("platform").isNotNull()).select("asin", "platform")
    return (
        skew_aware_join(
            filter_dated_reviews(signed(reviews)).select(
                "asin", "reviewerID", "year", "month"
            ),
            platforms,
            ["asin"],
        )
        .groupBy("platform", "year", "month")
        .agg(
            review_count(),
            _distinct_sketch(_MONTHLY_REGISTER_BITS, "reviewerID").alias("reviewers"),
        )
    )


def reviewer_reach(summaries: DataFrame) -> DataFrame:
    """Estimate distinct reviewers per platform and year from monthly summaries. A null year means all years."""
    return summaries.groupingSets(
        [["platform", "year"], ["platform"]], "platform", "year"
    ).agg(
        F.sum("review_count").alias("review_count"),
        _distinct_estimate("reviewers").alias("reviewer_estimate"),
    )


def approx_length_quantiles(
    reviews: DataFrame, percentiles: Sequence[int] = LENGTH_PERCENTS
) -> DataFrame:
    """Estimate text length percentiles per rating, with a rank error of at most about 0.1 percentage points."""
    sketches = collect_list("sketch")
    merged_sketch = aggregate(
        F.slice(sketches, 2, MERGE_GROUPS), sketches[0], kll_sketch_merge_bigint
    )
    estimates = kll_sketch_get_quantile_bigint(
        merged_sketch, lit([percentile / 100 for percentile in percentiles])
    )
    return (
        reviews.filter(col("reviewText").isNotNull())
        .withColumn("merge_group", merge_group())
        .groupBy("overall", "merge_group")
        .agg(
            review_count(),
            kll_sketch_agg_bigint("reviewText_length", _QUANTILE_SKETCH_SIZE).alias(
                "sketch"
            ),
        )
        .groupBy("overall")
        .agg(
            F.sum("review_count").alias("text_count"),
            map_from_arrays(lit(list(percentiles)), estimates).alias("at"),
        )
        .select(
            "overall", "text_count", explode("at").alias("percent", "length_estimate")
        )
        .select("overall", "percent", "text_count", col("length_estimate").cast("int"))
    )


def approx_frequent_words(reviews: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every word with at least ``min_share`` of a band's word occurrences, and none below half that share.

    The count error is under a quarter of ``min_share``: a frequent-items sketch tracking n words has a maximum error of
    about 2.7 / n of the total, regardless of vocabulary size.
    """
    max_items_tracked = lit(round(20 / min_share))
    top_k = lit(round(2 / min_share))
    sketches = (
        select_texts_with_band(reviews)
        .withColumn("merge_group", merge_group())
        .select("band", "merge_group", explode(words("reviewText")).alias("word"))
        .groupBy("band", "merge_group")
        .agg(
            count("*").alias("total_words"),
            call_function(
                "approx_top_k_accumulate", col("word"), max_items_tracked
            ).alias("sketch"),
        )
        .groupBy("band")
        .agg(
            F.sum("total_words").alias("total_words"),
            call_function(
                "approx_top_k_combine", col("sketch"), max_items_tracked
            ).alias("sketch"),
        )
    )
    top_words = inline(call_function("approx_top_k_estimate", col("sketch"), top_k))
    estimates = sketches.select(
        "band", top_words.alias("word", "frequency_estimate"), "total_words"
    )
    return estimates.filter(
        col("frequency_estimate") >= 0.75 * min_share * col("total_words")
    )
