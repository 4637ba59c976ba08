"""Queries that run each corpus operator with production settings, given a SparkSession and a Parquet directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    greatest,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract,
    sha2,
    size,
    struct,
)

from starloom.llm.deobfuscation import fit_character_model
from starloom.llm.embedding_dedup import find_embedding_duplicates
from starloom.llm.exact_dedup import find_exact_duplicates
from starloom.llm.language_id import UNDETERMINED, fit_language_model, identify_language
from starloom.llm.mixing import plan_mix, round_robin_weights
from starloom.llm.quality import fit_quality_model, score_quality
from starloom.llm.selection import filter_by_decisions
from starloom.llm.sentence_pieces import encode_and_check
from starloom.llm.simhash import simhash_groups
from starloom.llm.texts import lower_ascii, text_or_empty
from starloom.llm.token_counts import count_tokens
from starloom.llm.toxicity import fit_toxicity_model, score_toxicity
from starloom.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls, extract_path
from starloom.llm.vocabularies import vocabulary_path
from starloom.plans.scratch import materialize, create_scratch_folder
from starloom.plans.skew import skew_aware_join

SOURCE_WEIGHTS = (5, 2, 1)
CONTEXT_LENGTH = 4_096
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group (ignoring ASCII case), the id to keep, and the text's SHA-256."""
    documents = read_corpus_table(spark, data_dir, "documents")
    checksum = sha2(lower_ascii(text_or_empty("text")), 256)
    # Pack the checksum into the id struct, because the operator only hashes candidate duplicates.
    tagged_df = documents.select(
        struct("doc_id", checksum.alias("text_sha256")).alias("tag"), "text"
    )
    return find_exact_duplicates(tagged_df, id_column="tag").select(
        "tag.doc_id",
        col("keep_id.doc_id").alias("keep_id"),
        "group_size",
        "kept",
        "tag.text_sha256",
    )


EXACT_DEDUP_SQL = """
    SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
           doc_id = max(doc_id) OVER same AS kept, sha256(folded) AS text_sha256
    FROM (
        SELECT doc_id,
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
        FROM documents
    )
    WINDOW same AS (PARTITION BY folded)
"""


def standard_mix(documents: DataFrame) -> DataFrame:
    """Plan a mix of 150% of the corpus word count, weighted by ``SOURCE_WEIGHTS``, using each document at most twice."""
    return plan_mix(
        documents, round_robin_weights(SOURCE_WEIGHTS), budget_share=1.5, max_repeats=2
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the standard mix, with its source's size and target."""
    plan = standard_mix(read_corpus_table(spark, data_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's weakly supervised quality score and whether it is kept."""
    documents = read_corpus_table(spark, data_dir, "documents")
    score = col("quality_score")
    scored_df = score_quality(documents, fit_quality_model(documents))
    return scored_df.select(
        "doc_id", score.alias("score"), (score >= 0.5).alias("kept")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on a 75% split. ``rejected`` flags low-similarity predictions."""
    documents = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    model = fit_language_model(documents.filter(~col("held_out")))
    return identify_language(documents, model).select(
        "doc_id",
        "held_out",
        col("nearest_language").alias("lang_pred"),
        col("language_score").alias("score"),
        (col("language") == UNDETERMINED).alias("rejected"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, training on the labels of an 80% split."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    is_held_out = _in_fold(0, of=5)
    labels_df = (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~is_held_out)
        .select("doc_id", "toxic")
    )
    labels_df = materialize(
        documents.select("doc_id").join(labels_df, "doc_id", "left"), "toxicity-labels"
    )
    non_toxic_df, toxic_df = (
        filter_by_decisions(documents, labels_df, col("toxic") == label).withColumn(
            "toxic", lit(label)
        )
        for label in (0, 1)
    )
    model = fit_toxicity_model(
        non_toxic_df.union(toxic_df), fit_character_model(documents)
    )
    score = col("toxicity")
    return score_toxicity(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
    )


def check_piece_round_trip(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``piece_ids`` and ``n_pieces``, and whether the ids decode to the original text."""
    encoded_df = encode_and_check(documents, vocabulary_path())
    return encoded_df.select(
        "doc_id",
        "piece_ids",
        size("piece_ids").cast("long").alias("n_pieces"),
        "round_trip",
    )


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check the round trip."""
    return check_piece_round_trip(read_corpus_table(spark, data_dir, "documents"))


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its near-duplicate group, linked at Hamming distance <= 3."""
    groups_df = simhash_groups(
        read_corpus_table(spark, data_dir, "documents"),
        shingle_length=3,
        max_distance=3,
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by ``URL_RULES``, falling back to its host's fraction of low-quality or toxic pages.

    Labels are joined on the document id at the end of the URL path. Pages without a match are unlabelled.
    """
    doc_id = regexp_extract(
        extract_path(col("url")), r"/(\d{1,18})(?:\.html?)?/?$", 1
    ).try_cast("long")
    pages_df = read_corpus_table(spark, data_dir, "pages").select(
        "page_id", "url", doc_id.alias("doc_id")
    )
    is_bad = F.max(greatest(col("quality") == 0, col("toxic") == 1))
    labels_df = (
        read_corpus_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(is_bad.alias("bad"))
    )
    return classify_urls(
        skew_aware_join(pages_df, labels_df, ["doc_id"], "left"), URL_RULES
    )


def token_counts(
    spark: SparkSession, data_dir: str, cache_path: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds ``CONTEXT_LENGTH``.

    If ``cache_path`` is omitted, the cache starts empty.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    counts_df = count_tokens(
        documents,
        vocabulary_path(),
        cache_path or create_scratch_folder(spark, "token-cache"),
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_LENGTH).alias("over_limit"),
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's matches at cosine similarity >= 0.95, its duplicate group, and whether it is kept."""
    return find_embedding_duplicates(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def _in_fold(fold: int, of: int) -> Column:
    return pmod(crc32(col("doc_id").cast("string")), lit(of)).eqNullSafe(fold)
