"""Toxicity scoring for deobfuscated text.

A single insult makes a text toxic regardless of length, so the scorer is a noisy-OR model: each distinct word of the
deobfuscated text that matches or starts with a learned term makes the text toxic with that term's probability. The
probabilities are fitted jointly, which down-weights harmless words that merely co-occur with toxic ones.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    concat,
    count_if,
    explode,
    flatten,
    lit,
    log,
    split,
    substring,
    transform,
    try_divide,
    when,
)

from starloom.llm.deobfuscation import CharacterModel, deobfuscate
from starloom.llm.selection import sample_training_examples
from starloom.llm.texts import apply_in_chunks, valid_utf8_text, to_list_array
from starloom.plans.ranking import top_n
from starloom.plans.scratch import materialized

STEM_LENGTHS = range(3, 9)
# A term is either a word prefix or a whole word followed by this marker.
WORD_END = "."


@dataclass(frozen=True)
class ToxicityModel:
    """A deobfuscation language model, per-term toxicity probabilities, and the base rate for texts with no terms."""

    characters: CharacterModel
    terms: dict[str, float]
    base_rate: float

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        matches = _find_terms(self.characters.restore(texts), list(self.terms))
        term_log_clean_probs = np.log1p(-np.array(list(self.terms.values())))[
            matches.flatten().to_numpy()
        ]
        text_log_clean_probs = np.bincount(
            matches.value_parent_indices().to_numpy(), term_log_clean_probs, len(texts)
        )
        return pa.array(
            1 - (1 - self.base_rate) * np.exp(text_log_clean_probs), pa.float64()
        )


def fit_toxicity_model(
    examples: DataFrame,
    character_model: CharacterModel,
    *,
    text_column: str = "text",
    label_column: str = "toxic",
    sample_size: int = 20_000,
    max_terms: int = 5_000,
    min_evidence: float = 3.0,
    shrinkage: float = 2.0,
) -> ToxicityModel:
    """Fit a model on at most ``sample_size`` distinct labelled texts; rows with a null label are ignored.

    A term is a candidate if it occurs in more toxic texts than expected by chance, with a log-likelihood ratio of at
    least ``min_evidence``. Only the top ``max_terms`` are kept. Each term is regularized with a pseudo-count of
    ``shrinkage`` clean texts. Without toxic examples the model has no terms and flags nothing.
    """
    label = col(label_column).cast("int") == 1
    labelled = examples.select(
        valid_utf8_text(text_column).alias("text"), label.alias("toxic")
    ).dropna()
    deobfuscated = deobfuscate(
        sample_training_examples(labelled, sample_size),
        character_model,
        restored_column="text",
    )
    with materialized(deobfuscated, "toxicity-sample") as sample:
        candidates = _select_candidate_terms(sample, max_terms, min_evidence)
        terms = apply_in_chunks(
            lambda texts: _find_terms(texts, candidates), col("text"), "array<int>"
        )
        matches = (
            sample.select("draw", "toxic", terms.alias("terms"))
            .toArrow()
            .sort_by("draw")
        )
    term_probs, base_rate = fit_noisy_or(
        matches["terms"].combine_chunks(),
        matches["toxic"].to_numpy(),
        len(candidates),
        shrinkage,
    )
    learned_terms = {
        term: float(prob) for term, prob in zip(candidates, term_probs) if prob >= 0.001
    }
    return ToxicityModel(character_model, learned_terms, base_rate)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, *, text_column: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1. Texts with no terms, including null and empty ones, get the base rate.

    A score depends only on the text, so duplicate rows get the same score and nulls in other columns have no effect.
    """
    return documents.withColumn(
        "toxicity",
        apply_in_chunks(model.scores, valid_utf8_text(text_column), "double"),
    )


def fit_noisy_or(
    matches: pa.ListArray,
    is_toxic: np.ndarray,
    terms: int,
    shrinkage: float,
    iterations: int = 200,
) -> tuple[np.ndarray, float]:
    """Fit the noisy-OR term probabilities and base rate by expectation-maximization."""
    text_idx = matches.value_parent_indices().to_numpy()
    term_idx = matches.flatten().to_numpy()
    occurrences = np.bincount(term_idx, minlength=terms)
    text_idx, term_idx = text_idx[is_toxic[text_idx]], term_idx[is_toxic[text_idx]]
    term_probs, base_rate = np.full(terms, 0.5), 0.1
    for _ in range(iterations):
        weights = is_toxic / (
            1
            - (1 - base_rate)
            * np.exp(
                np.bincount(text_idx, np.log1p(-term_probs)[term_idx], len(is_toxic))
            )
        )
        term_probs = (
            term_probs
            * np.bincount(term_idx, weights[text_idx], terms)
            / (occurrences + shrinkage)
        )
        base_rate = (base_rate * weights.sum() + 0.1) / (len(is_toxic) + 1)
    return term_probs, float(base_rate)


def _terms(text: Column) -> Column:
    def extract_word_terms(word: Column) -> Column:
        stems = (
            when(F.length(word) >= length, substring(word, 1, length))
            for length in STEM_LENGTHS
        )
        return array(concat(word, lit(WORD_END)), *stems)

    words = array_remove(array_distinct(split(text, " ")), "")
    return array_distinct(flatten(transform(words, extract_word_terms)))


def _select_candidate_terms(
    sample: DataFrame, max_terms: int, min_evidence: float
) -> list[str]:
    # Longer texts contain more terms, so a term's expected toxic rate is the toxic texts' share of all characters.
    length = F.length("text")
    toxic_share = sample.agg(
        try_divide(F.sum(when(col("toxic"), length)), F.sum(length))
    ).first()[0]
    if not toxic_share or toxic_share == 1:
        return []
    occurrences = sample.select(
        "toxic", explode(_terms(col("text"))).alias("term")
    ).dropna()
    counts = occurrences.groupBy("term").agg(
        count_if("toxic").alias("toxic"), F.count("*").alias("texts")
    )

    def compute_partial_llr(observed: Column, expected_share: float) -> Column:
        return when(
            observed > 0, observed * log(observed / col("texts") / expected_share)
        ).otherwise(0.0)

    llr = compute_partial_llr(col("toxic"), toxic_share) + compute_partial_llr(
        col("texts") - col("toxic"), 1 - toxic_share
    )
    is_overrepresented = col("toxic") / col("texts") > min(
        2 * toxic_share, (1 + toxic_share) / 2
    )
    candidates = counts.filter((llr >= min_evidence) & is_overrepresented)
    top_terms = top_n(candidates, [llr.desc(), col("term")], max_terms)
    return _drop_redundant_stems(dict(top_terms.select("term", "toxic").collect()))


def _drop_redundant_stems(toxic_counts: dict[str, int]) -> list[str]:
    """Drop stems whose toxic occurrences nearly all come from one longer term, such as "tra" from "trash"."""
    redundant = {
        term[:length]
        for term, count in toxic_counts.items()
        for length in STEM_LENGTHS
        if length < len(term) and count >= 0.8 * toxic_counts.get(term[:length], 0)
    }
    return [term for term in toxic_counts if term not in redundant]


def _find_terms(texts: pa.Array, terms: list[str]) -> pa.ListArray:
    """For each deobfuscated text, return the indices into ``terms`` matched by each of its distinct words."""
    words = pc.split_pattern(texts, " ")
    encoded = pc.dictionary_encode(words.flatten())
    marked_words = pc.binary_join_element_wise(encoded.dictionary, WORD_END, "")
    parent_indices = words.value_parent_indices().to_numpy()
    word_ids = encoded.indices.to_numpy()
    vocabulary = pa.array(terms, pa.string())
    forms = (
        marked_words,
        *(pc.utf8_slice_codeunits(marked_words, 0, length) for length in STEM_LENGTHS),
    )
    matches = np.column_stack(
        [pc.index_in(form, vocabulary).fill_null(-1).to_numpy() for form in forms]
    )
    # The longer prefixes of a short word equal the whole word, so avoid counting that match twice.
    matches[:, 1:][matches[:, 1:] == matches[:, :1]] = -1
    has_match = (matches >= 0).any(axis=1)[word_ids]
    text_idx, word_idx = np.divmod(
        np.unique(parent_indices[has_match] * len(matches) + word_ids[has_match]),
        len(matches),
    )
    pair_idx, form = np.nonzero(matches[word_idx] >= 0)
    return to_list_array(
        pa.array(matches[word_idx[pair_idx], form], pa.int32()),
        np.bincount(text_idx[pair_idx], minlength=len(texts)),
    )
