"""Text length and word frequency queries over review text."""

from pyspark.sql import DataFrame, SparkSession

from starloom.operators import lengths, words
from starloom.queries.common import (
    KEPT_REVIEWS_SQL,
    MEAN_RATING_SQL,
    load_prepared_reviews,
    rounded_sql,
    words_sql,
)

_TEXTS_SQL = f"(SELECT * FROM {KEPT_REVIEWS_SQL} WHERE reviewText IS NOT NULL)"
WORD_OCCURRENCES_SQL = (
    f"(SELECT asin, band, unnest({words_sql()}) AS word FROM {_TEXTS_SQL})"
)


def length_vs_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count and mean rating for each of four text length bins."""
    return lengths.length_vs_rating(load_prepared_reviews(spark, data_dir))


LENGTH_VS_RATING_SQL = f"""
SELECT CASE WHEN length(reviewText) < 50 THEN 'Muy corta (<50)' WHEN length(reviewText) < 200 THEN 'Corta (50-200)'
            WHEN length(reviewText) < 500 THEN 'Media (200-500)' ELSE 'Larga (>500)' END AS text_length_bin,
       count(*) AS review_count, {MEAN_RATING_SQL} AS avg_rating,
       {rounded_sql("avg(length(reviewText))", 0)} AS avg_length
FROM {_TEXTS_SQL} GROUP BY 1 ORDER BY avg_rating, text_length_bin
"""


def text_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean length and mean word count of review texts."""
    return lengths.text_statistics(load_prepared_reviews(spark, data_dir))


TEXT_STATISTICS_SQL = rf"""
SELECT count(*) AS text_count, avg(length(reviewText)) AS avg_review_length,
       avg(len(regexp_extract_all(reviewText, '[^\s\x0b]+'))) AS avg_word_count
FROM {_TEXTS_SQL}
"""


def length_rating_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between review length and rating."""
    return lengths.length_rating_correlation(load_prepared_reviews(spark, data_dir))


LENGTH_RATING_CORRELATION_SQL = f"""
SELECT count(*) AS review_count, nullif(corr(length(reviewText), overall), 'NaN'::DOUBLE) AS correlation
FROM {_TEXTS_SQL}
"""


def _most_frequent_words_sql(band: str) -> str:
    return f"""
    SELECT word, count(*) AS frequency FROM {WORD_OCCURRENCES_SQL} WHERE band = '{band}'
    GROUP BY word ORDER BY frequency DESC, word LIMIT 100
    """


def positive_words_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent words in reviews of four stars or more."""
    return words.positive_words_frequency(load_prepared_reviews(spark, data_dir))


POSITIVE_WORDS_FREQUENCY_SQL = _most_frequent_words_sql("positive")


def negative_words_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent words in reviews of two stars or fewer."""
    return words.negative_words_frequency(load_prepared_reviews(spark, data_dir))


NEGATIVE_WORDS_FREQUENCY_SQL = _most_frequent_words_sql("negative")


def word_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each common word's ratio of relative frequency in positive versus negative reviews."""
    return words.word_polarity(load_prepared_reviews(spark, data_dir))


WORD_POLARITY_SQL = f"""
SELECT *, ((positive_count + 1) / sum(positive_count + 1) OVER ())
          / ((negative_count + 1) / sum(negative_count + 1) OVER ()) AS polarity_ratio
FROM (
    SELECT word, count(*) FILTER (band = 'positive') AS positive_count,
           count(*) FILTER (band = 'negative') AS negative_count
    FROM {WORD_OCCURRENCES_SQL} WHERE band IS NOT NULL GROUP BY word
)
QUALIFY positive_count + negative_count >= 10
"""


def phrase_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent bigrams per rating band (positive and negative)."""
    return words.phrase_frequency(load_prepared_reviews(spark, data_dir))


PHRASE_FREQUENCY_SQL = f"""
WITH pairs AS (
    SELECT band, unnest(words) AS a, unnest(words[2:]) AS b
    FROM (SELECT band, {words_sql(1)} AS words FROM {_TEXTS_SQL} WHERE band IS NOT NULL)
),
phrases AS (
    SELECT band, a || ' ' || b AS phrase, count(*) AS frequency
    FROM pairs WHERE b IS NOT NULL AND (length(a) > 3 OR length(b) > 3) GROUP BY 1, 2
)
SELECT band, (row_number() OVER (PARTITION BY band ORDER BY frequency DESC, phrase))::INT AS rank, phrase, frequency
FROM phrases QUALIFY rank <= 100
"""


def tfidf_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 words by TF-IDF weight per rating band (positive and negative)."""
    return words.tfidf_words(load_prepared_reviews(spark, data_dir))


TFIDF_WORDS_SQL = f"""
WITH texts AS (
    SELECT band, row_number() OVER () AS text_id, count(*) OVER (PARTITION BY band) AS n, {words_sql()} AS words
    FROM {_TEXTS_SQL} WHERE band IS NOT NULL
),
scored AS (
    SELECT band, word, count(*) AS frequency, count(DISTINCT text_id) AS text_count,
           frequency * ln((n + 1) / (text_count + 1)) AS tfidf
    FROM (SELECT band, text_id, n, unnest(words) AS word FROM texts) GROUP BY band, word, n
)
SELECT band, (row_number() OVER (PARTITION BY band ORDER BY {rounded_sql("tfidf", 6)} DESC, word))::INT AS rank, word,
       frequency, text_count, tfidf
FROM scored QUALIFY rank <= 100
"""


def product_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five keywords by TF-IDF weight for each product."""
    return words.product_keywords(load_prepared_reviews(spark, data_dir))


PRODUCT_KEYWORDS_SQL = f"""
WITH counts AS (
    SELECT asin, word, count(*) AS frequency, count(*) OVER (PARTITION BY word) AS product_count
    FROM {WORD_OCCURRENCES_SQL} GROUP BY asin, word
),
scored AS (
    SELECT *, frequency * ln(((SELECT count(DISTINCT asin) FROM {_TEXTS_SQL}) + 1) / (product_count + 1)) AS tfidf
    FROM counts
)
SELECT asin, (row_number() OVER (PARTITION BY asin ORDER BY {rounded_sql("tfidf", 6)} DESC, word))::INT AS rank, word,
       frequency, product_count, tfidf
FROM scored QUALIFY rank <= 5
"""
