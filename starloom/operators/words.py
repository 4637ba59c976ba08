"""Word and phrase statistics for review text. Tokenization is defined by ``functions.text.words``."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    asc,
    broadcast,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    lit,
    ln,
    octet_length,
    posexplode,
    size,
    spark_partition_id,
    split,
    when,
    zeroifnull,
)

from starloom.functions.ratings import (
    MAX_NEGATIVE_RATING,
    MIN_POSITIVE_RATING,
    is_negative,
    is_positive,
    rating_band,
)
from starloom.functions.text import MIN_WORD_LENGTH, word_bigrams, words
from starloom.plans.merges import SumMerge
from starloom.plans.ranking import top_n, top_per_group
from starloom.plans.scratch import materialize
from starloom.plans.sizes import MAX_BROADCAST_ROWS, estimate_partitions
from starloom.plans.skew import (
    find_hot_keys,
    skew_aware_join,
    assign_salt,
    with_salt_count,
)

WORD_LIST_LENGTH = 100
REVIEWS_PER_TASK = 50_000
PRODUCT_WORDS_PER_TASK = 500_000

# Each review explodes into dozens of rows, so weight it accordingly when sizing salt buckets.
_ROWS_PER_REVIEW = 50

# Sentinel token appended to every text to count documents and words in one pass. Real words are never empty.
_EVERY_TEXT = ""


def commonest_first() -> list[Column]:
    """Return the sort order of a word list: descending frequency, then alphabetical."""
    return [desc("frequency"), asc("word")]


def select_texts_with_band(reviews: DataFrame) -> DataFrame:
    """Select ``band`` and ``reviewText`` from the positive and negative reviews with non-null text."""
    filtered_reviews = reviews.filter(
        (is_positive() | is_negative()) & col("reviewText").isNotNull()
    )
    return filtered_reviews.select(rating_band().alias("band"), "reviewText")


def word_frequencies(
    texts: DataFrame, *keys: str, min_length: int = MIN_WORD_LENGTH
) -> DataFrame:
    """Return the ``frequency`` of each ``word`` in ``reviewText``, grouped by ``keys``.

    Words never contain spaces, so texts are split on spaces and the raw tokens are pre-aggregated. Lowercasing and
    regular expressions then run once per distinct token instead of over all text, which is about three times as fast.
    """
    token_counts = (
        texts.select(*keys, explode(split("reviewText", " ")).alias("piece"))
        .filter(octet_length("piece") >= min_length)
        .groupBy(*keys, "piece")
        .count()
    )
    return (
        token_counts.withColumn("word", explode(words("piece", min_length)))
        .groupBy(*keys, "word")
        .agg(F.sum("count").alias("frequency"))
    )


def positive_words_frequency(
    reviews: DataFrame,
    min_rating: float = MIN_POSITIVE_RATING,
    min_length: int = MIN_WORD_LENGTH,
    limit: int = WORD_LIST_LENGTH,
) -> DataFrame:
    """Return the most frequent words in positive reviews."""
    frequencies = word_frequencies(
        reviews.filter(is_positive(min_rating)), min_length=min_length
    )
    return top_n(frequencies, commonest_first(), limit)


def negative_words_frequency(
    reviews: DataFrame,
    max_rating: float = MAX_NEGATIVE_RATING,
    min_length: int = MIN_WORD_LENGTH,
    limit: int = WORD_LIST_LENGTH,
) -> DataFrame:
    """Return the most frequent words in negative reviews."""
    frequencies = word_frequencies(
        reviews.filter(is_negative(max_rating)), min_length=min_length
    )
    return top_n(frequencies, commonest_first(), limit)


def word_polarity(reviews: DataFrame, min_frequency: int = 10) -> DataFrame:
    """Return each frequent word's positive-to-negative likelihood ratio, with add-one smoothing."""

    def sum_band_frequency(band: str) -> Column:
        return F.sum(when(col("band") == band, col("frequency")).otherwise(0)).alias(
            f"{band}_count"
        )

    frequencies = word_frequencies(select_texts_with_band(reviews), "band")
    counts = frequencies.groupBy("word").agg(
        sum_band_frequency("positive"), sum_band_frequency("negative")
    )

    def estimate_likelihood(count_col: str) -> Column:
        return (col(count_col) + 1) / counts.agg(F.sum(count_col) + count("*")).scalar()

    return counts.filter(
        col("positive_count") + col("negative_count") >= min_frequency
    ).withColumn(
        "polarity_ratio",
        estimate_likelihood("positive_count") / estimate_likelihood("negative_count"),
    )


def phrase_frequency(reviews: DataFrame, limit: int = WORD_LIST_LENGTH) -> DataFrame:
    """Return the most frequent bigrams per band. One word may be short, to preserve negations like "not good"."""
    phrases = (
        select_texts_with_band(reviews)
        .select("band", words("reviewText", min_length=1).alias("words"))
        .select("band", inline(word_bigrams("words")))
        .filter(
            greatest(octet_length("first"), octet_length("second")) >= MIN_WORD_LENGTH
        )
        .groupBy("band", concat_ws(" ", "first", "second").alias("phrase"))
        .agg(count("*").alias("frequency"))
    )
    top_phrases = top_per_group(
        phrases, ["band"], [desc("frequency"), asc("phrase")], limit
    )
    return top_phrases.select("band", "rank", "phrase", "frequency")


def _tfidf(doc_freq_col: str, documents: Column) -> Column:
    return col("frequency") * ln((documents + 1) / (col(doc_freq_col) + 1))


def _top_words_by_weight(scored: DataFrame, group: str, limit: int) -> DataFrame:
    rounded = scored.withColumn("weight", F.round("tfidf", 6))
    return top_per_group(rounded, [group], [desc("weight"), asc("word")], limit)


def tfidf_words(reviews: DataFrame, limit: int = WORD_LIST_LENGTH) -> DataFrame:
    """Return the top words by TF-IDF per band, treating each review as a document."""
    # Concatenate each text's words and distinct words to get term and document frequencies in one pass.
    tokens = concat("words", array_distinct("words"), array(lit(_EVERY_TEXT)))
    is_occurrence = col("position") < col("word_count")
    counts = materialize(
        select_texts_with_band(reviews)
        .select("band", words("reviewText").alias("words"))
        .withColumn("word_count", size("words"))
        .select("band", "word_count", posexplode(tokens).alias("position", "word"))
        .groupBy("band", "word")
        .agg(
            count_if(is_occurrence).alias("frequency"),
            count_if(~is_occurrence).alias("text_count"),
        ),
        "word-counts",
    )
    docs_per_band = counts.filter(col("word") == _EVERY_TEXT).select(
        "band", col("text_count").alias("texts")
    )
    scored = (
        counts.filter(col("word") != _EVERY_TEXT)
        .join(broadcast(docs_per_band), "band")
        .withColumn("tfidf", _tfidf("text_count", col("texts")))
    )
    return _top_words_by_weight(scored, "band", limit).select(
        "band", "rank", "word", "frequency", "text_count", "tfidf"
    )


def _count_words_per_product(reviews: DataFrame) -> DataFrame:
    """Return the ``frequency`` of each ``word`` per ``asin``, with the product's salt bucket count in ``_slices``.

    Texts are repartitioned by product first, which bounds the reviews per task regardless of input split size. Only
    hot products need a second aggregation to sum the partial counts of their salt buckets.
    """
    num_partitions = max(
        estimate_partitions(reviews), math.ceil(reviews.count() / REVIEWS_PER_TASK)
    )
    hot_products = find_hot_keys(
        reviews.withColumn("_weight", lit(_ROWS_PER_REVIEW)), ["asin"], "_weight"
    )
    counts = materialize(
        with_salt_count(
            reviews.filter(col("reviewText").isNotNull()).select("asin", "reviewText"),
            hot_products,
        )
        .withColumn(
            "_slice", assign_salt(col("_slices"), spark_partition_id(), "reviewText")
        )
        .repartition(num_partitions, "asin", "_slice")
        .withColumn("word", explode(array_append(words("reviewText"), _EVERY_TEXT)))
        .groupBy("asin", "_slices", "_slice", "word")
        .agg(count("*").alias("frequency"))
        .drop("_slice"),
        "product-words",
    )
    is_salted = col("_slices") > 1
    merged = SumMerge()(
        counts.filter(is_salted).repartition(num_partitions, "asin", "word"),
        ["asin", "_slices", "word"],
    )
    return counts.filter(~is_salted).union(materialize(merged, "busy-product-words"))


def _estimate_sort_partitions(doc_freqs: DataFrame) -> int:
    """Estimate the number of partitions needed to sort all product-word rows for the given words."""
    (row_count,) = doc_freqs.agg(zeroifnull(F.sum("product_count"))).first()
    return max(1, math.ceil(row_count / PRODUCT_WORDS_PER_TASK))


def _with_product_count(counts: DataFrame, doc_freqs: DataFrame) -> DataFrame:
    """Add each word's document frequency as ``product_count``.

    The most common words account for most rows, so a fixed number of them is broadcast and only the rest are shuffled.
    """
    common_words = top_n(
        doc_freqs, [desc("product_count"), asc("word")], MAX_BROADCAST_ROWS
    )
    broadcast_joined = counts.join(broadcast(common_words), "word", "left")
    is_rare = col("product_count").isNull()
    rare_words = doc_freqs.join(broadcast(common_words), "word", "left_anti")
    shuffle_joined = skew_aware_join(
        broadcast_joined.filter(is_rare).drop("product_count"),
        doc_freqs,
        ["word"],
        hot=find_hot_keys(doc_freqs, ["word"], "product_count"),
        min_partitions=_estimate_sort_partitions(rare_words),
    )
    return broadcast_joined.filter(~is_rare).unionByName(shuffle_joined)


def product_keywords(reviews: DataFrame, limit: int = 5) -> DataFrame:
    """Return each product's top keywords by TF-IDF, treating all reviews of a product as one document."""
    counts = _count_words_per_product(reviews)
    doc_freqs = materialize(
        counts.groupBy("word").agg(count("*").alias("product_count")), "word-spread"
    )
    num_products = doc_freqs.agg(F.max("product_count")).scalar()
    # Ranking sorts a whole partition, and the input splits of the materialized counts are far too large for that.
    num_partitions = max(
        estimate_partitions(reviews), _estimate_sort_partitions(doc_freqs)
    )
    term_freqs = counts.filter(col("word") != _EVERY_TEXT).repartition(
        num_partitions, "asin", assign_salt(col("_slices"), "word")
    )
    scored = _with_product_count(term_freqs.drop("_slices"), doc_freqs)
    scored = scored.withColumn("tfidf", _tfidf("product_count", num_products))
    return _top_words_by_weight(scored, "asin", limit).select(
        "asin", "rank", "word", "frequency", "product_count", "tfidf"
    )
