"""Training corpus pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last preserve the input schema. The first stage drops null and empty texts, and the second drops duplicate rows. Extra
columns and nulls in other columns pass through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from starloom.llm.exact_dedup import drop_exact_duplicates
from starloom.llm.mixing import apply_mix
from starloom.llm.quality import drop_low_quality, fit_quality_model
from starloom.llm.queries import check_piece_round_trip, read_corpus_table, standard_mix
from starloom.llm.simhash import drop_near_duplicates
from starloom.plans.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the unlabeled input. Texts with no words are always dropped."""
    return drop_low_quality(docs, fit_quality_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates (SimHash Hamming distance <= 3) and keep the smallest id in each cluster."""
    return drop_near_duplicates(docs, shingle_length=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its target. Each document appears zero, one or two times."""
    return apply_mix(docs, standard_mix(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode all rows, including duplicates, as SentencePiece ids and verify the round trip. Null text has no ids."""
    return check_piece_round_trip(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("mix_sources", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``<sf_dir>/documents.parquet``. Each result is written as Parquet and read again."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
