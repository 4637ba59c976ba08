"""Topic extraction from review text.

Opinion and filler words are distributed evenly across products, while subject words are concentrated in the reviews of
particular products. Subject words are selected first, with no stop word list or vocabulary size limit. Products are
then clustered on those words, word weights are computed per cluster, and each review is assigned the topic that best
matches its words. The vocabulary and weights stay in DataFrames throughout.
"""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_repeat,
    asc,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    flatten,
    get,
    lit,
    log1p,
    log2,
    max_by,
    monotonically_increasing_id,
    pmod,
    sort_array,
    sqrt,
    struct,
    xxhash64,
)

from starloom.functions.ratings import review_count
from starloom.functions.text import words
from starloom.plans.ranking import top_n, top_per_group
from starloom.plans.scratch import materialize
from starloom.plans.skew import find_hot_keys, skew_aware_join

_MIN_CONCENTRATION = 1.5
# Pseudocount added to each product's total mentions, so that a duplicated short review has little effect.
_MENTION_DAMPING = 200
# K-means tends to split one topic while combining two others. Over-clustering and then merging avoids this.
_CLUSTERS_PER_TOPIC = 3


def extract_review_topics(
    reviews: DataFrame,
    topics: int = 8,
    words_per_topic: int = 10,
    num_features: int = 2**15,
    max_iterations: int = 100,
    seed: int = 7,
) -> DataFrame:
    """Return each topic's top words, review count, review share and mean rating.

    Reviews with no subject words or no text are grouped under a null ``topic``. Subject words are hashed into
    ``num_features`` dimensions for product clustering only. K-means usually converges well before
    ``max_iterations``.
    """
    distinct_words = array_distinct(words(coalesce("reviewText", lit("")))).alias(
        "words"
    )
    tokenized = reviews.select(
        monotonically_increasing_id().alias("review"), "asin", "overall", distinct_words
    )
    tokenized = materialize(tokenized, "review-words")
    # Deduplicate texts per product so that repeats do not inflate word concentration.
    product_words = (
        tokenized.select("asin", "words")
        .distinct()
        .select("asin", explode("words").alias("word"))
    )
    mentions = materialize(product_words.groupBy("asin", "word").count(), "mentions")
    vocabulary = subject_words(mentions, at_least=topics * words_per_topic)
    hot_keys = find_hot_keys(vocabulary, ["word"], "mentions")
    subject_mentions = materialize(
        skew_aware_join(mentions, vocabulary.select("word"), ["word"], hot=hot_keys),
        "subject-mentions",
    )

    product_topics = _assign_product_topics(
        subject_mentions, topics, num_features, max_iterations, seed
    )
    weights = _compute_word_weights(
        skew_aware_join(subject_mentions, product_topics, ["asin"])
    )
    review_words = tokenized.select("review", explode("words").alias("word"))
    topic_scores = (
        skew_aware_join(review_words, weights, ["word"])
        .groupBy("review", "topic")
        .agg(F.sum("weight").alias("fit"))
    )
    review_topics = topic_scores.groupBy("review").agg(
        max_by("topic", struct("fit", "topic")).alias("topic")
    )

    top_words = top_per_group(
        weights, ["topic"], [desc("weight"), asc("word")], words_per_topic
    )
    words_by_rank = sort_array(collect_list(struct("rank", "word")))["word"]
    return (
        tokenized.join(review_topics, "review", "left")
        .groupBy("topic")
        .agg(review_count(), avg("overall").alias("avg_rating"))
        .join(
            top_words.groupBy("topic").agg(
                array_join(words_by_rank, " ").alias("leading_words")
            ),
            "topic",
            "left",
        )
        .withColumn(
            "review_share",
            col("review_count") / F.sum("review_count").over(Window.partitionBy()),
        )
        .select("topic", "leading_words", "review_count", "review_share", "avg_rating")
    )


def subject_words(mentions: DataFrame, at_least: int) -> DataFrame:
    """Select product-specific words and their total ``mentions``, given a ``count`` per product and word.

    Concentration is the ratio of how often two reviews of one product both use a word to the rate expected by chance.
    The top ``at_least`` words by concentration are included even if they fall below the threshold.
    """
    count = col("count").cast("double")
    size = col("size")
    product_sizes = materialize(
        mentions.groupBy("asin").agg(F.sum(count).alias("size")), "product-sizes"
    )
    total_mentions, total_pair_weight = product_sizes.agg(
        F.sum(size), F.sum(size * size / (size + _MENTION_DAMPING))
    ).first()
    cooccurrence = F.sum(count * (count - 1) / (size + _MENTION_DAMPING))
    concentration = cooccurrence / (
        F.pow(F.sum(count) / total_mentions, 2) * total_pair_weight
    )
    scored = (
        skew_aware_join(mentions, product_sizes, ["asin"])
        .groupBy("word")
        .agg(F.sum("count"), concentration)
    )
    scored = materialize(
        scored.toDF("word", "mentions", "concentration"), "concentrations"
    )
    top_words = top_n(scored, [desc("concentration"), asc("word")], at_least)
    meets_threshold = col("concentration") >= _MIN_CONCENTRATION
    vocabulary = scored.filter(meets_threshold).union(
        top_words.filter(~meets_threshold)
    )
    return materialize(vocabulary.drop("concentration"), "subject-words")


def _assign_product_topics(
    subject_mentions: DataFrame,
    topics: int,
    num_features: int,
    max_iterations: int,
    seed: int,
) -> DataFrame:
    """Assign a ``topic`` to each product with a subject word. Use one topic if all have the same set of hashed words."""
    hash_buckets = subject_mentions.groupBy(
        "asin", pmod(xxhash64("word"), lit(num_features)).alias("slot")
    ).agg(ceil(log2(F.sum("count") + 1)).cast("int").alias("repeats"))
    # Products with more distinct words are more informative, so weight them higher, with diminishing returns.
    products = hash_buckets.groupBy("asin").agg(
        sort_array(flatten(collect_list(array_repeat("slot", "repeats")))).alias(
            "slots"
        ),
        F.pow(log1p(F.count("*")), 4).alias("weight"),
    )
    products = materialize(products, "product-subjects")
    fingerprint = xxhash64(array_distinct("slots"))
    if not products.agg(F.min(fingerprint) < F.max(fingerprint)).first()[0]:
        return products.select("asin", lit(0).alias("topic"))

    points = HashingTF(
        inputCol="slots", outputCol="features", numFeatures=num_features
    ).transform(products)
    estimator = KMeans(
        k=topics * _CLUSTERS_PER_TOPIC,
        seed=seed,
        distanceMeasure="cosine",
        weightCol="weight",
    )
    model = estimator.setMaxIter(max_iterations).fit(points)
    cluster_to_topic = _merge_closest_clusters(
        model.clusterCenters(), model.summary.clusterSizes, topics
    )
    product_topics = model.transform(points).select(
        "asin", get(lit(cluster_to_topic), "prediction").alias("topic")
    )
    return materialize(product_topics, "product-themes")


def _compute_word_weights(subject_mentions: DataFrame) -> DataFrame:
    """Compute the ``weight`` of each ``word`` in each ``topic``, L2-normalized per topic."""
    raw_weights = materialize(
        subject_mentions.groupBy("topic", "word").agg(
            F.sum(log1p("count")).alias("sum")
        ),
        "topic-words",
    )
    topic_norms = raw_weights.groupBy("topic").agg(
        sqrt(F.sum(col("sum") * col("sum"))).alias("length")
    )
    normalized = raw_weights.join(broadcast(topic_norms), "topic").withColumn(
        "weight", col("sum") / col("length")
    )
    return materialize(normalized.select("topic", "word", "weight"), "word-weights")


def _merge_closest_clusters(
    centers: list[np.ndarray], sizes: list[int], topics: int
) -> list[int]:
    """Repeatedly merge the two clusters with the smallest cohesion loss, and return each original cluster's topic."""
    cluster_sums = np.array([center * size for center, size in zip(centers, sizes)])
    cluster_to_topic = np.arange(len(cluster_sums))
    while len(cluster_sums) > topics:
        dot_products = cluster_sums @ cluster_sums.T
        sq_norms, (a, b) = np.diag(dot_products), np.triu_indices(len(cluster_sums), 1)
        losses = (
            np.sqrt(sq_norms[a])
            + np.sqrt(sq_norms[b])
            - np.sqrt(sq_norms[a] + sq_norms[b] + 2 * dot_products[a, b])
        )
        target = a[losses.argmin()]
        source = b[losses.argmin()]
        cluster_sums[target] += cluster_sums[source]
        cluster_sums = np.delete(cluster_sums, source, axis=0)
        cluster_to_topic = np.where(
            cluster_to_topic == source,
            target,
            cluster_to_topic - (cluster_to_topic > source),
        )
    return cluster_to_topic.tolist()
