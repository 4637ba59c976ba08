"""Nearest-centroid language identification on TF-IDF character n-grams, with multiple centroids per language."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, when

from starloom.llm.selection import sample_training_examples
from starloom.llm.texts import apply_in_chunks, valid_utf8_text

UNDETERMINED = "und"
FEATURE_BITS = 16
FEATURES = 2**FEATURE_BITS
LONGEST_GRAM = 4
# Limits the model size: all centroids (256 KiB each) are shipped to every task.
MAX_CENTROIDS = 1_024

_CHARACTERS_AT_ONCE = 2**18
_SPACE = ord(" ")
# Treat non-letter ASCII characters as word separators.
_SEPARATORS = bytes(
    code if chr(code).isalpha() or code > 127 else _SPACE for code in range(256)
)
# 2^32 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_FACTOR = np.uint32(2_654_435_761)

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """L2-normalized centroids, one per column, each with a language label and a minimum cosine similarity."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    min_cosines: np.ndarray

    def nearest(self, texts: pa.Array) -> pa.Array:
        """Return each text's nearest language, its cosine similarity, and whether that is below the threshold."""
        predictions = []
        for text in texts.to_pylist():
            if not (text and self.languages):
                predictions.append((UNDETERMINED, 0.0, True))
                continue
            indices, values = _tfidf_vector(text, self.idf)
            similarities = values @ self.centroids.take(indices, axis=0)
            best_idx = similarities.argmax()
            is_rejected = bool(similarities[best_idx] < self.min_cosines[best_idx])
            predictions.append(
                (
                    self.languages[best_idx],
                    min(1.0, float(similarities[best_idx])),
                    is_rejected,
                )
            )
        return pa.array(
            predictions,
            pa.struct(
                {"language": pa.string(), "cosine": pa.float64(), "too_far": pa.bool_()}
            ),
        )


def fit_language_model(
    examples: DataFrame,
    *,
    text_column: str = "text",
    language_column: str = "lang",
    centroids_per_language: int = 4,
    sample_per_language: int = 2_000,
    rejection_quantile: float = 0.01,
    rejection_factor: float = 0.5,
) -> LanguageModel:
    """Fit the model on rows that have a language label and at least one letter, ignoring all other rows.

    Document frequencies are computed over all eligible rows. Each language's centroids are fitted with spherical
    k-means on at most ``sample_per_language`` distinct texts. Its rejection threshold is ``rejection_factor`` times the
    ``rejection_quantile`` of the cosine similarities in that sample.
    """
    texts_df = examples.select(
        col(language_column).cast("string").alias("language"),
        _text_with_letters(text_column).alias("text"),
    ).dropna()
    num_languages = examples.agg(count_distinct(language_column)).first()[0]
    if num_languages * centroids_per_language > MAX_CENTROIDS:
        raise ValueError(
            f"{num_languages} languages would have more than {MAX_CENTROIDS} centroids"
        )
    idf = _inverse_document_frequencies(texts_df)

    def fit_centroids(sample: pa.Table) -> pa.Table:
        vectors = [
            _tfidf_vector(text.as_py(), idf) for text in sample.sort_by("draw")["text"]
        ]
        centroids, similarities = spherical_kmeans(vectors, centroids_per_language)
        common_fields = {
            "language": sample["language"][0].as_py(),
            "min_cosine": rejection_factor
            * float(np.quantile(similarities, rejection_quantile)),
        }
        return pa.Table.from_pylist(
            [
                common_fields | {"number": i, "centroid": row}
                for i, row in enumerate(centroids)
            ]
        )

    by_language = sample_training_examples(
        texts_df, sample_per_language, ["language"]
    ).groupBy("language")
    fitted = by_language.applyInArrow(
        fit_centroids,
        "language string, min_cosine double, number long, centroid array<float>",
    )
    fitted = fitted.toArrow().sort_by(
        [("language", "ascending"), ("number", "ascending")]
    )
    centroids = (
        fitted["centroid"].combine_chunks().flatten().to_numpy().reshape(-1, FEATURES)
    )
    return LanguageModel(
        idf,
        centroids.T.copy(),
        fitted["language"].to_pylist(),
        fitted["min_cosine"].to_numpy(),
    )


def identify_language(
    documents: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``nearest_language``, ``language_score`` (cosine similarity) and ``language`` ("und" below the threshold).

    If the text is null or has no letters, or the model is empty, both language columns are "und" and the score is 0.
    Ties are broken by language sort order. Predictions depend only on the text, so duplicate rows get the same result.
    """
    return_type = "struct<language: string, cosine: double, too_far: boolean>"
    predictions_df = documents.withColumn(
        "language",
        apply_in_chunks(model.nearest, _text_with_letters(text_column), return_type),
    )
    nearest_language = col("language")["language"]
    return predictions_df.withColumns(
        {
            "nearest_language": nearest_language,
            "language_score": col("language")["cosine"],
            "language": when(col("language")["too_far"], UNDETERMINED).otherwise(
                nearest_language
            ),
        }
    )


def spherical_kmeans(
    vectors: list[SparseVector], num_clusters: int, max_iterations: int = 20
) -> tuple[np.ndarray, np.ndarray]:
    """Return L2-normalized centroids, one per row, and each vector's cosine similarity to its assigned centroid.

    Initial cluster assignments are round-robin.
    """
    assignments = np.arange(len(vectors)) % num_clusters
    for _ in range(max_iterations):
        cluster_sums = np.zeros((num_clusters, FEATURES), np.float32)
        for (indices, values), cluster in zip(vectors, assignments):
            cluster_sums[cluster, indices] += values
        cluster_sums = cluster_sums[cluster_sums.any(axis=1)]
        centroids = cluster_sums / np.linalg.norm(cluster_sums, axis=1, keepdims=True)
        centroids_t = centroids.T.copy()
        similarities = np.array(
            [values @ centroids_t.take(indices, axis=0) for indices, values in vectors]
        )
        if (similarities.argmax(axis=1) == assignments).all():
            break
        assignments = similarities.argmax(axis=1)
    return centroids, similarities.max(axis=1)


def _text_with_letters(column: str) -> Column:
    return when(col(column).cast("string").rlike(r"\p{L}"), valid_utf8_text(column))


def _inverse_document_frequencies(texts: DataFrame) -> np.ndarray:
    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The extra last element holds the total document count.
        doc_freqs = np.zeros(FEATURES + 1, np.int64)
        for batch in batches:
            doc_freqs[FEATURES] += len(batch)
            for text in batch["text"]:
                doc_freqs[_count_ngrams(text.as_py())[0]] += 1
        yield pa.record_batch(
            {"slot": np.flatnonzero(doc_freqs), "documents": doc_freqs[doc_freqs > 0]}
        )

    partition_counts_df = texts.select("text").mapInArrow(
        count_document_frequencies, "slot long, documents long"
    )
    totals = (
        partition_counts_df.groupBy("slot")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_freqs = np.zeros(FEATURES + 1)
    doc_freqs[totals["slot"].to_numpy()] = totals["documents"].to_numpy()
    return (1 + np.log((1 + doc_freqs[FEATURES]) / (1 + doc_freqs[:FEATURES]))).astype(
        np.float32
    )


def _count_ngrams(text: str) -> SparseVector:
    """Return hashed feature indices and counts for the character n-grams of the lowercased, space-padded words."""
    normalized = b" ".join(
        [b"", *text.lower().encode().translate(_SEPARATORS).split(), b""]
    ).decode()
    code_points = np.frombuffer(normalized.encode("utf-32-le"), np.uint32)
    counts = np.zeros(FEATURES, np.int32)
    for start in range(0, len(code_points), _CHARACTERS_AT_ONCE):
        hashes = np.zeros(min(_CHARACTERS_AT_ONCE, len(code_points)), np.uint32)
        for offset in range(start, start + LONGEST_GRAM):
            next_chars = code_points[offset : offset + _CHARACTERS_AT_ONCE]
            hashes = (hashes[: len(next_chars)] + next_chars) * _HASH_FACTOR
            np.add.at(
                counts, (hashes >> 32 - FEATURE_BITS).astype(np.intp), np.int32(1)
            )
    indices = np.flatnonzero(counts > 0)
    return indices, counts[indices]


def _tfidf_vector(text: str, idf: np.ndarray) -> SparseVector:
    indices, counts = _count_ngrams(text)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[indices]
    return indices, values / np.linalg.norm(values)
