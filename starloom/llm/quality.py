"""A weakly supervised document quality classifier that needs no human labels.

Overlapping heuristic labelling functions vote on each document. Expectation-maximisation estimates their accuracies
from how they agree, and the resulting soft labels train a linear scorer over hashed features. The scorer generalises
to documents on which the labelling functions abstain or conflict.
"""

import math
import operator
import string
import zlib
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exists, expr, lit, pmod, when

from starloom.llm.selection import sample_training_examples
from starloom.llm.texts import apply_in_chunks, text_or_empty
from starloom.plans.scratch import materialized

FEATURES = 2**18
MAX_LABELLING_FUNCTIONS = 12
DOCUMENTS_PER_SHARD = 2_500

TEXT_METRICS = (
    "words",
    "word_length",
    "symbols_per_word",
    "sentence_ends_per_word",
    "plain_word_share",
    "shouted_word_share",
    "letterless_word_share",
    "stutter_share",
    "distinct_pair_share",
)

# Each labelling function is a ("bad", "good") pair of SQL predicates on the text metrics. It abstains if neither holds.
# These defaults assume space-delimited words; pass custom labelling functions for other writing systems.
LABELLING_FUNCTIONS = {
    "plain_words": (
        "plain_word_share < 0.6 AND words >= 8",
        "plain_word_share > 0.85 AND stutter_share < 0.3",
    ),
    "symbols": ("symbols_per_word > 0.3 AND words >= 8", "false"),
    "shouting": ("shouted_word_share > 0.4", "false"),
    "lists": ("letterless_word_share > 0.3 AND words >= 8", "false"),
    "stutter": ("stutter_share > 0.3", "false"),
    "variety": (
        "distinct_pair_share < 0.25",
        "distinct_pair_share > 0.6 AND symbols_per_word < 0.1",
    ),
    "sentences": (
        "sentence_ends_per_word < 0.005 AND words >= 50",
        "sentence_ends_per_word BETWEEN 0.02 AND 0.5 AND stutter_share < 0.3 AND letterless_word_share < 0.2",
    ),
    "word_length": ("word_length NOT BETWEEN 2 AND 20 AND words >= 8", "false"),
}

_PUNCTUATION = b".,;:?'\"()-"
_NON_ASCII = bytes(range(128, 256))
_SHAPE_TRANSLATION = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + _NON_ASCII,
    b"A" * 26 + b"9" * 10 + b"a" * (26 + len(_NON_ASCII)),
)
_SHAPE_MARKS = np.isin(np.arange(256), list(b"Aa9"))
# Down-weight words relative to word shapes so that topic alone does not determine the score.
_WORD_SCALE = 0.25


@dataclass(frozen=True)
class LabelModel:
    """The prior probability that a document is good, and the estimated accuracy of each labelling function."""

    good_share: float
    accuracies: dict[str, float]

    def chance_of_good(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of "good" for each row of votes (1 = good, -1 = bad, 0 = abstain)."""
        weights = _logit(np.array(list(self.accuracies.values())))
        return _sigmoid(_logit(self.good_share) + votes @ weights)


@dataclass(frozen=True)
class QualityModel:
    """Hashed feature weights and the label model used to train them."""

    weights: np.ndarray
    labels: LabelModel

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text, given as bytes, is good. Texts without words score 0."""
        margins = []
        for text in texts.to_pylist():
            indices, values = _extract_features(text)
            margins.append(self.weights[indices] @ values if len(indices) else -np.inf)
        return pa.array(_sigmoid(np.array(margins)), pa.float64())


def fit_quality_model(
    documents: DataFrame,
    *,
    text_column: str = "text",
    labelling_functions: Mapping[str, tuple[str, str]] = LABELLING_FUNCTIONS,
    sample_size: int = 20_000,
    epochs: int = 6,
) -> QualityModel:
    """Fit the label model on all documents and the scorer on at most ``sample_size`` distinct texts.

    The scorer is fitted on shards of the sample in parallel, and the shard weights are averaged. Texts on which every
    labelling function abstains are excluded from training. If none remain, every text with words scores 0.5.
    """
    if not 0 < len(labelling_functions) <= MAX_LABELLING_FUNCTIONS:
        raise ValueError(
            f"there must be 1 to {MAX_LABELLING_FUNCTIONS} labellers, which bounds the patterns of votes"
        )
    texts_df = documents.select(text_or_empty(text_column).cast("binary").alias("text"))
    vote_patterns = (
        _with_votes(texts_df, labelling_functions).groupBy("votes").count().collect()
    )
    votes = np.array([row["votes"] for row in vote_patterns]).reshape(
        -1, len(labelling_functions)
    )
    label_model = fit_label_model(
        list(labelling_functions),
        votes,
        np.array([row["count"] for row in vote_patterns]),
    )

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        soft_labels = label_model.chance_of_good(np.array(shard["votes"].to_pylist()))
        shard_weights = _fit_scorer(
            [_extract_features(text.as_py()) for text in shard["text"]],
            soft_labels,
            epochs,
        )
        return pa.table(
            {
                "slot": np.flatnonzero(shard_weights),
                "weight": shard_weights[shard_weights != 0],
            }
        )

    weights = np.zeros(FEATURES)
    with materialized(
        _with_votes(
            sample_training_examples(texts_df, sample_size), labelling_functions
        ),
        "quality-sample",
    ) as sample_df:
        num_shards = max(1, math.ceil(sample_df.count() / DOCUMENTS_PER_SHARD))
        sharded_df = sample_df.withColumn(
            "shard", pmod("draw", lit(num_shards))
        ).repartition(num_shards, "shard")
        shard_weights_df = sharded_df.groupBy("shard").applyInArrow(
            fit_shard, "slot long, weight double"
        )
        # Sum as decimals so the result does not depend on aggregation order.
        weight_sum = F.sum(col("weight").cast("decimal(18, 12)")).cast("double")
        totals = (
            shard_weights_df.groupBy("slot").agg(weight_sum.alias("weight")).toArrow()
        )
    weights[totals["slot"].to_numpy()] = totals["weight"].to_numpy() / num_shards
    return QualityModel(weights, label_model)


def score_quality(
    documents: DataFrame, model: QualityModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``quality_score``, the probability that a text is good. Null texts and texts without words score 0.

    Scores depend only on the text, so duplicate rows get the same score and nulls in other columns have no effect.
    """
    return documents.withColumn(
        "quality_score", _quality_score_column(model, text_column)
    )


def drop_low_quality(
    documents: DataFrame,
    model: QualityModel,
    *,
    text_column: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Keep documents whose ``score_quality`` score is at least ``threshold``. The schema is unchanged."""
    return documents.filter(_quality_score_column(model, text_column) >= threshold)


def fit_label_model(
    names: list[str], votes: np.ndarray, counts: np.ndarray
) -> LabelModel:
    """Fit the label model by expectation-maximisation over distinct vote patterns and their document counts.

    Each labelling function has a prior of 8 correct votes out of 10, which breaks the symmetry between "good" and "bad"
    and smooths the estimates for functions that rarely vote.
    """
    model = LabelModel(0.5, dict.fromkeys(names, 0.8))
    for _ in range(1_000):
        expected_good = counts * model.chance_of_good(votes)
        expected_correct = expected_good @ (votes > 0) + (counts - expected_good) @ (
            votes < 0
        )
        accuracies = (expected_correct + 8) / (counts @ (votes != 0) + 10)
        max_delta = np.abs(accuracies - list(model.accuracies.values())).max()
        model = LabelModel(
            float((expected_good.sum() + 1) / (counts.sum() + 2)),
            dict(zip(names, accuracies.tolist())),
        )
        if max_delta < 1e-9:
            break
    return model


def _quality_score_column(model: QualityModel, text_column: str) -> Column:
    return apply_in_chunks(
        model.scores, text_or_empty(text_column).cast("binary"), "double"
    )


def _with_votes(
    texts_df: DataFrame, labelling_functions: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Add a ``votes`` array column and drop rows on which every labelling function abstains."""

    def compute_metrics(chunk: pa.Array) -> pa.Array:
        metrics_type = pa.struct(dict.fromkeys(TEXT_METRICS, pa.float64()))
        return pa.array(
            [_compute_text_metrics(text) for text in chunk.to_pylist()], metrics_type
        )

    metrics = apply_in_chunks(
        compute_metrics,
        col("text"),
        f"struct<{', '.join(f'{name}: double' for name in TEXT_METRICS)}>",
    )
    votes = [
        when(expr(bad), -1).when(expr(good), 1).otherwise(0)
        for bad, good in labelling_functions.values()
    ]
    metrics_df = texts_df.withColumn("measures", metrics).select(
        *texts_df.columns, "measures.*"
    )
    votes_df = metrics_df.select(*texts_df.columns, array(*votes).alias("votes"))
    return votes_df.filter(exists("votes", lambda vote: vote != 0))


def _extract_words_and_shapes(text: bytes) -> tuple[list[bytes], list[bytes]]:
    """Return the lowercased words and their word shapes, e.g. "AaAa'a" for "McGee's" and "$9!!" for "$100!!"."""
    shape_chars = np.frombuffer(b" " + text.translate(_SHAPE_TRANSLATION), np.uint8)
    continues_run = (shape_chars[1:] == shape_chars[:-1]) & _SHAPE_MARKS.take(
        shape_chars[1:]
    )
    return text.lower().split(), shape_chars[1:][~continues_run].tobytes().split()


def _compute_text_metrics(text: bytes) -> dict[str, float] | None:
    words, shapes = _extract_words_and_shapes(text)
    if not words:
        return None
    totals = dict.fromkeys(TEXT_METRICS, 0)
    for shape, count in Counter(shapes).items():
        stripped = shape.removesuffix(b"!").strip(_PUNCTUATION)
        totals["symbols_per_word"] += count * len(
            stripped.translate(None, b"Aa9" + _PUNCTUATION)
        )
        totals["sentence_ends_per_word"] += count * shape.rstrip(b"'\")").endswith(
            (b"a.", b"a?", b"a!")
        )
        totals["plain_word_share"] += count * (
            stripped.translate(None, b"a'-") in (b"", b"A") and stripped != b""
        )
        totals["letterless_word_share"] += count * (b"a" not in shape.lower())
    totals["shouted_word_share"] = sum(map(bytes.isupper, text.split()))
    totals["word_length"] = sum(map(len, words))
    totals["stutter_share"] = sum(map(operator.eq, words, words[1:]))
    totals["distinct_pair_share"] = len(set(zip(words, words[1:]))) + 1
    return {name: total / len(words) for name, total in totals.items()} | {
        "words": len(words)
    }


def _extract_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed feature indices and values for word shapes, shape bigrams and words.

    A word that repeats the previous word gets a sentinel shape.
    """
    words, shapes = _extract_words_and_shapes(text)
    for position in np.flatnonzero(
        np.fromiter(map(operator.eq, words, words[1:]), bool)
    ).tolist():
        shapes[position + 1] = b"again"
    bigram_counts = Counter(zip(shapes, shapes[1:]))
    shape_counts = Counter(shapes)
    word_counts = Counter(words)
    feature_groups = (
        _hash_features(shape_counts, shape_counts.values(), 0, 1.0),
        _hash_features(map(b" ".join, bigram_counts), bigram_counts.values(), 1, 1.0),
        _hash_features(word_counts, word_counts.values(), 2, _WORD_SCALE),
    )
    indices, values = zip(*feature_groups)
    return np.concatenate(indices), np.concatenate(values)


def _hash_features(
    terms: Iterable[bytes], counts: Iterable[int], offset: int, scale: float
) -> tuple[np.ndarray, np.ndarray]:
    """Hash terms into a sparse vector of scaled square roots of their relative frequencies.

    The square root makes each feature group's L2 norm independent of text length.
    """
    term_freqs = np.fromiter(counts, float)
    indices = (np.fromiter(map(zlib.crc32, terms), np.int64) + offset) % FEATURES
    return indices, scale * np.sqrt(term_freqs / max(1, term_freqs.sum()))


def _fit_scorer(
    examples: list[tuple[np.ndarray, np.ndarray]], soft_labels: np.ndarray, epochs: int
) -> np.ndarray:
    """Fit logistic regression on soft labels by stochastic gradient descent, decaying the learning rate each epoch."""
    weights = np.zeros(FEATURES)
    for epoch in range(1, epochs + 1):
        for (indices, values), label in zip(examples, soft_labels):
            np.add.at(
                weights,
                indices,
                (label - _sigmoid(weights[indices] @ values)) / epoch * values,
            )
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _logit(prob: np.ndarray) -> np.ndarray:
    return np.log(prob / (1 - prob))
