"""Normalize leetspeak, inserted spaces and repeated letters with a noisy-channel model.

Each observed character maps to a few candidate symbols: a letter, a word boundary or a deletion. The candidates form a
lattice, and Viterbi decoding finds the path that minimizes channel cost plus character language model cost. Decoding
is vectorized across the distinct tokens in a chunk of text. Adjacent tokens that look like word fragments share one
lattice, in which the gaps between them may be skipped. Costs are negative log probabilities (natural log).
"""

import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.texts import (
    apply_in_chunks,
    iter_chunks,
    valid_utf8_text,
    to_list_array,
)

# Maps each leetspeak character to the letters it may represent.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "(": "c",
    "€": "e",
}
NON_LETTER_COST = 0.5
SUBSTITUTION_COST = 2.0
SEPARATOR_COST = 1.5
DOUBLING_COST = 3.0
STRETCHING_COST = 0.2
SPLITTING_COST = 7.0
# A token is a candidate fragment if one of its leading symbols, or its end-of-word boundary, exceeds this cost.
FRAGMENT_COST = 7.0

ORDER = 5
# Pseudo-count weight of the next lower-order estimate in each interpolation step.
SMOOTHING = 3.0
TABLE_BITS = 22

# A context packs the previous ORDER - 1 letters of the current word into an integer, so 0 marks the start of a word.
_SYMBOL_BITS = 12
_ANY_SYMBOL = 2**_SYMBOL_BITS - 1
_CONTEXT_MASK = 2 ** (_SYMBOL_BITS * (ORDER - 1)) - 1
_BOUNDARY, _NOTHING = 0, -1
# Longer tokens are decoded in spans of this many characters, and the context is reset for each span.
_SPAN_LENGTH = 96
_FRAGMENTS_PER_LATTICE = 8
# Marks the gap between fragments. It is whitespace, so it never occurs inside a token.
_GAP_MARKER = "\t"
_DECODE_BATCH_SIZE = 2**17
_WORD_BATCH_SIZE = 2**16
_EDGE_PUNCTUATION = ".,;:?\"')"
_SPACED_CHARS_PATTERN = re.compile(r"\s[^\s](?:[ \t]+[^\s](?![^\W_])){2,}")
# 2^64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
_HASH_FACTOR = np.uint64(11_400_714_819_323_198_485)


class CharacterModel:
    """Interpolated character n-gram model over individual words, with counts stored in a fixed-size hash table."""

    def __init__(self, slots: np.ndarray, counts: np.ndarray):
        self._slots = slots.astype(np.int32)
        self._counts = counts.astype(np.float32)

    @cached_property
    def _table(self) -> np.ndarray:
        table = np.zeros(2**TABLE_BITS, np.float32)
        table[self._slots] = self._counts
        return table

    def cost(self, contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the negative log probability of each symbol given its context."""
        probability = 2.0**-_SYMBOL_BITS
        count = np.inf
        total = np.inf
        for length in range(ORDER):
            # An n-gram is never more frequent than its substrings, so capping its count corrects most hash collisions.
            total = np.minimum(
                self._table[_hash_index(contexts, _ANY_SYMBOL, length)], total
            )
            count = np.minimum(
                np.minimum(self._table[_hash_index(contexts, symbols, length)], count),
                total,
            )
            probability = (count + np.float64(SMOOTHING) * probability) / (
                total + SMOOTHING
            )
        return -np.log(probability)

    def restore(self, texts: pa.Array) -> pa.Array:
        """Return the most likely deobfuscated form of each text, as lowercase words joined by single spaces."""
        tokens = _tokenize(texts)
        encoded = pc.dictionary_encode(tokens.flatten())
        text_ids = tokens.value_parent_indices().to_numpy()
        token_ids = encoded.indices.to_numpy().copy()
        decoded = self._read(encoded.dictionary)

        is_continuation = self._continues_word(
            encoded.dictionary, decoded, token_ids, text_ids
        )
        in_run = is_continuation | np.roll(is_continuation, -1)
        run_lengths = np.diff(np.flatnonzero(np.r_[~is_continuation[in_run], True]))
        runs = pc.binary_join(
            to_list_array(encoded.dictionary.take(token_ids[in_run]), run_lengths),
            _GAP_MARKER,
        )
        token_ids[in_run & ~is_continuation] = len(decoded) + np.arange(len(runs))
        decoded = pa.concat_arrays([decoded, self._read(runs)])

        has_output = (
            ~is_continuation & (pc.binary_length(decoded).to_numpy() > 0)[token_ids]
        )
        word_counts = np.bincount(text_ids[has_output], minlength=len(texts))
        return pc.binary_join(
            to_list_array(decoded.take(token_ids[has_output]), word_counts), " "
        )

    def _read(self, tokens: pa.Array) -> pa.Array:
        encoded = pc.dictionary_encode(pc.ascii_trim(tokens, _EDGE_PUNCTUATION))
        words = encoded.dictionary
        # Alphabetic tokens with no consecutive repeats have only one lattice path, so they need no decoding.
        is_ambiguous = ~_is_alpha(words) | _has_repeated_chars(words, 2)
        if is_ambiguous.any():
            chunks = filter(
                len, iter_chunks(words.filter(is_ambiguous), _DECODE_BATCH_SIZE)
            )
            decoded = pa.concat_arrays([decode(self, chunk) for chunk in chunks])
            words = pc.replace_with_mask(words, pa.array(is_ambiguous), decoded)
        return words.take(encoded.indices)

    def _continues_word(
        self,
        tokens: pa.Array,
        decoded: pa.Array,
        token_ids: np.ndarray,
        text_ids: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the token occurrences that may continue the previous token's word.

        At least one of the two tokens must look like a fragment, no punctuation may separate them, and the n-gram
        spanning the gap must have been observed within a word. This avoids merging out-of-vocabulary words.
        """
        codes, lengths = _to_code_points(decoded)
        first = np.cumsum(lengths) - lengths
        last = np.cumsum(lengths) - 1
        edge_ngrams = _pack_ngrams(codes)[
            np.stack([*(np.minimum(first + i, last) for i in range(ORDER - 1)), last])
        ]
        ngrams = pc.dictionary_encode(edge_ngrams.ravel())
        is_unlikely = (
            self.cost(*np.divmod(ngrams.dictionary.to_numpy(), 2**_SYMBOL_BITS))
            > FRAGMENT_COST
        )
        is_unlikely = is_unlikely[ngrams.indices.to_numpy()].reshape(edge_ngrams.shape)
        can_merge_left, can_merge_right = (
            (lengths > 1)
            & pc.equal(trim(tokens, _EDGE_PUNCTUATION), tokens).to_numpy(
                zero_copy_only=False
            )
            for trim in (pc.ascii_ltrim, pc.ascii_rtrim)
        )
        gaps = 1 + np.flatnonzero(
            is_unlikely[-1][token_ids[:-1]]
            | is_unlikely[:-1].any(axis=0)[token_ids[1:]]
        )
        left, right = token_ids[gaps - 1], token_ids[gaps]
        can_merge = (
            (text_ids[gaps - 1] == text_ids[gaps])
            & can_merge_right[left]
            & can_merge_left[right]
        )
        is_continuation = np.zeros(len(token_ids), bool)
        is_continuation[gaps] = can_merge & self._has_seen(
            edge_ngrams[-1, left] >> _SYMBOL_BITS, edge_ngrams[0, right]
        )
        return _offsets_from_start(~is_continuation) % _FRAGMENTS_PER_LATTICE > 0

    def _has_seen(self, contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return whether each symbol was observed after its context, at any position in a word."""
        seen = np.ones(len(contexts), bool)
        for length in range(1, ORDER):
            is_shorter = contexts < 2 ** (_SYMBOL_BITS * (length - 1))
            seen &= is_shorter | (
                self._table[_hash_index(contexts, symbols, length)] > 0
            )
        return seen


def fit_character_model(
    documents: DataFrame, *, text_column: str = "text"
) -> CharacterModel:
    """Fit an n-gram model on all unobfuscated words in the documents. If there are none, the model is uniform."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_chunks = (
                pc.ascii_trim(_tokenize(texts).flatten(), _EDGE_PUNCTUATION)
                for texts in iter_chunks(batch["text"])
            )
            words = _sum_counts_by_key(
                pc.value_counts(tokens).flatten() for tokens in token_chunks
            )
            word_chunks = (
                words.slice(start, _WORD_BATCH_SIZE)
                for start in range(0, len(words) + 1, _WORD_BATCH_SIZE)
            )
            yield _sum_counts_by_key(
                _extract_ngrams(*chunk.columns) for chunk in word_chunks
            )

    def count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contexts, symbols = np.divmod(batch["key"].to_numpy(), 2**_SYMBOL_BITS)
            slots = (
                _hash_index(contexts, last, length)
                for length in range(ORDER)
                for last in (symbols, _ANY_SYMBOL)
            )
            yield _sum_counts_by_key((pa.array(keys), batch["count"]) for keys in slots)

    counts = documents.select(valid_utf8_text(text_column).alias("text"))
    for step in (count_ngrams, count_slots):
        counts = (
            counts.mapInArrow(step, "key long, count long")
            .groupBy("key")
            .agg(F.sum("count").alias("count"))
        )
    table = counts.toArrow()
    return CharacterModel(table["key"].to_numpy(), table["count"].to_numpy())


def deobfuscate(
    documents: DataFrame,
    model: CharacterModel,
    *,
    text_column: str = "text",
    restored_column: str = "restored_text",
) -> DataFrame:
    """Add a column with the output of ``CharacterModel.restore``. Null texts and texts with no letters become empty."""
    return documents.withColumn(
        restored_column,
        apply_in_chunks(model.restore, valid_utf8_text(text_column), "string"),
    )


def decode(model: CharacterModel, tokens: pa.Array) -> pa.Array:
    """Return the most likely decoding of each lowercase token, as space-separated words."""
    codes, lengths = _to_code_points(tokens)
    ends = np.cumsum(lengths)
    emissions, costs = build_lattice(codes, lengths)
    offsets = np.arange(len(codes)) - np.repeat(ends - lengths, lengths)
    path = viterbi(model, emissions, costs, np.flatnonzero(offsets % _SPAN_LENGTH == 0))
    path[path == _BOUNDARY] = ord(" ")
    path[ends - 1] = ord("\n")
    lines = (
        path[path != _NOTHING].astype("<u4").tobytes().decode("utf-32-le").split("\n")
    )
    return pa.array([" ".join(line.split()) for line in lines[:-1]], pa.string())


def build_lattice(
    codes: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the emissions and costs of the four arcs for each character of space-terminated tokens.

    The arcs keep the character, substitute one of two letters, or delete it. Leetspeak substitutions are disabled for
    tokens with no letters.
    """
    alphabet, index = np.unique(codes, return_inverse=True)
    emissions = np.full((len(alphabet), 4), _NOTHING)
    costs = np.full((len(alphabet), 4), np.inf)
    for row, char in enumerate(map(chr, alphabet)):
        emissions[row, 0], costs[row, 0] = (
            (ord(char), 0.0) if char.isalpha() else (_BOUNDARY, NON_LETTER_COST)
        )
        for arc, letter in enumerate(LEET_SUBSTITUTIONS.get(char, ""), 1):
            emissions[row, arc], costs[row, arc] = ord(letter), SUBSTITUTION_COST
        if not (char.isalnum() or char == " "):
            costs[row, 3] = SPLITTING_COST if char == _GAP_MARKER else SEPARATOR_COST
    emissions, costs = emissions[index], costs[index]
    has_letter = np.logical_or.reduceat(
        emissions[:, 0] != _BOUNDARY, np.cumsum(lengths) - lengths
    )
    costs[~np.repeat(has_letter, lengths), 1:3] = np.inf
    for run_length, cost in ((2, DOUBLING_COST), (3, STRETCHING_COST)):
        is_repeat = _is_run_end(codes, run_length)
        costs[is_repeat, 3] = np.minimum(costs[is_repeat, 3], cost)
    return emissions, costs


def viterbi(
    model: CharacterModel, emissions: np.ndarray, costs: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return each position's emission on the minimum-cost path through its span. A state is a (span, context) pair."""
    ends = np.r_[starts[1:], len(emissions)]
    span = np.arange(len(starts))
    context = np.zeros(len(starts), np.int64)
    cost = np.zeros(len(starts))
    active, backpointers = span, []
    while len(active):
        state, arc = np.nonzero(
            costs[starts[span[active]] + len(backpointers)] < np.inf
        )
        parent = active[state]
        span, context = span[parent], context[parent]
        position = starts[span] + len(backpointers)
        code = emissions[position, arc]
        cost = cost[parent] + costs[position, arc]
        # A boundary with an empty context is not scored but is still emitted: at the start of a span, it ends the
        # previous span's word.
        scored = np.flatnonzero(
            (code != _NOTHING) & ((code != _BOUNDARY) | (context != 0))
        )
        symbols = _symbols(code[scored])
        cost[scored] += model.cost(context[scored], symbols)
        context[scored] = (context[scored] << _SYMBOL_BITS | symbols) & _CONTEXT_MASK
        finished = position + 1 == ends[span]
        context[finished | (code == _BOUNDARY)] = 0

        order = np.lexsort((cost, context, span))
        best = order[
            np.r_[True, (np.diff(span[order]) != 0) | (np.diff(context[order]) != 0)]
        ]
        span = span[best]
        context = context[best]
        cost = cost[best]
        active = np.flatnonzero(~finished[best])
        backpointers.append(
            (parent[best], position[best], code[best], np.flatnonzero(finished[best]))
        )

    path = np.empty(len(emissions), np.int64)
    states = np.empty(0, np.int64)
    for parent, position, code, finished in reversed(backpointers):
        states = np.r_[states, finished]
        path[position[states]] = code[states]
        states = parent[states]
    return path


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Lowercase and split on whitespace, merging three or more consecutive single characters into one token."""
    merged = [
        _SPACED_CHARS_PATTERN.sub(
            lambda match: " " + "_".join(match[0].split()), " " + text
        )
        for text in texts.to_pylist()
    ]
    return pc.utf8_split_whitespace(pc.utf8_lower(pa.array(merged, pa.string())))


def _extract_ngrams(words: pa.Array, counts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Return the packed n-gram ending at each letter and word boundary of unobfuscated words, with its word's count."""
    is_clean = _is_alpha(words) & ~_has_repeated_chars(words, 3)
    codes, lengths = _to_code_points(words.filter(is_clean))
    return pa.array(_pack_ngrams(codes)), pa.array(
        np.repeat(counts.to_numpy()[is_clean], lengths)
    )


def _pack_ngrams(codes: np.ndarray) -> np.ndarray:
    """Pack each character of space-terminated words into an integer, with its context in the high bits."""
    symbols = _symbols(np.where(codes == ord(" "), _BOUNDARY, codes))
    offsets = _offsets_from_start(np.roll(symbols, 1) == _BOUNDARY)
    return sum(
        np.where(offsets >= lag, np.roll(symbols, lag), 0) << _SYMBOL_BITS * lag
        for lag in range(ORDER)
    )


def _offsets_from_start(is_start: np.ndarray) -> np.ndarray:
    """Return each position's offset from the most recent start."""
    positions = np.arange(len(is_start))
    return positions - np.maximum.accumulate(positions * is_start)


def _sum_counts_by_key(chunks: Iterator[tuple[pa.Array, pa.Array]]) -> pa.RecordBatch:
    """Sum counts by key, pre-aggregating each chunk so that only one full chunk is in memory at a time."""

    def aggregate(keys: pa.Array, counts: pa.Array) -> pa.RecordBatch:
        encoded = pc.dictionary_encode(keys)
        sums = np.bincount(encoded.indices.to_numpy(), counts.to_numpy()).astype(
            np.int64
        )
        return pa.record_batch({"key": encoded.dictionary, "count": sums})

    return aggregate(
        *pa.concat_batches([aggregate(*chunk) for chunk in chunks]).columns
    )


def _to_code_points(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all tokens, each token followed by a space, and the lengths including that space."""
    joined = " ".join([*tokens.to_pylist(), ""])
    return (
        np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.int64),
        pc.utf8_length(tokens).to_numpy() + 1,
    )


def _is_alpha(tokens: pa.Array) -> np.ndarray:
    return pc.utf8_is_alpha(tokens).to_numpy(zero_copy_only=False)


def _has_repeated_chars(tokens: pa.Array, run_length: int) -> np.ndarray:
    codes, lengths = _to_code_points(tokens)
    return np.logical_or.reduceat(
        _is_run_end(codes, run_length), np.cumsum(lengths) - lengths
    )


def _is_run_end(codes: np.ndarray, run_length: int) -> np.ndarray:
    """Return a mask of the non-space characters that end a run of ``run_length`` identical characters."""
    return np.logical_and.reduce(
        [
            codes != ord(" "),
            *(codes == np.roll(codes, lag) for lag in range(1, run_length)),
        ]
    )


def _symbols(codes: np.ndarray) -> np.ndarray:
    return np.where(codes < _ANY_SYMBOL, codes, 1 + codes % (_ANY_SYMBOL - 1))


def _hash_index(
    contexts: np.ndarray, symbols: np.ndarray | int, length: int
) -> np.ndarray:
    """Return the hash table slot for each symbol given the last ``length`` symbols of its context."""
    ngrams = (contexts & 2 ** (_SYMBOL_BITS * length) - 1) << _SYMBOL_BITS | symbols
    return (
        (ngrams << 3 | length).view(np.uint64) * _HASH_FACTOR
        >> np.uint64(64 - TABLE_BITS)
    ).view(np.int64)
