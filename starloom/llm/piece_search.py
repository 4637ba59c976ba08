"""Single-pass subword segmentation using an Aho-Corasick automaton and the Viterbi algorithm.

At each position, the automaton's output links list the pieces that end there, and each is a candidate for that
position's best score. This is sufficient for a unigram vocabulary. A BPE vocabulary stores merge priorities instead of
likelihoods, so two pieces may be adjacent only if BPE would not merge across their boundary. Exactly one path satisfies
this constraint at every step, and it matches the BPE output (Berglund and van der Merwe, 2023).
"""

import itertools
import math
import re
from collections import deque
from collections.abc import Collection, Mapping

import numpy as np

# SentencePiece scores an out-of-vocabulary character as its minimum score minus this penalty.
UNKNOWN_PENALTY = 10.0
# In a unigram model, a user-defined symbol scores this much per byte after the first.
SYMBOL_BONUS = 0.1
PAIR_CACHE_SIZE = 500_000

_NEG_INF = -math.inf


class PieceAutomaton:
    """Aho-Corasick automaton over a vocabulary of scored pieces. State 0 is the root.

    ``symbols`` are user-defined pieces, such as "<mask>". In BPE mode (``by_merging``) they are never split or extended,
    and overlaps resolve to the leftmost-longest match. In a unigram model they outscore all regular pieces.
    """

    def __init__(
        self,
        scores: Mapping[str, float],
        by_merging: bool,
        symbols: Collection[str] = (),
    ):
        # Round to float32 like the model's own scores, so ties do not depend on summation order.
        symbol_scores = {
            symbol: float(np.float32(SYMBOL_BONUS * (len(symbol.encode()) - 1)))
            for symbol in symbols
        }
        regular_scores = {
            piece: score
            for piece, score in scores.items()
            if piece not in symbol_scores
        }
        scores = regular_scores if by_merging else regular_scores | symbol_scores
        symbol_pattern = "|".join(
            map(re.escape, sorted(symbols, key=len, reverse=True))
        )
        self._symbol = (
            re.compile(f"({symbol_pattern})") if by_merging and symbols else None
        )
        self._scores = scores
        self._by_merging = by_merging
        self._children: list[dict[str, int]] = [{}]
        self._pieces = [""]
        for piece in (*sorted(set("".join(scores))), *scores):
            self._insert(piece)
        unknown_score = min(regular_scores.values(), default=0.0) - UNKNOWN_PENALTY
        self._state_scores = [
            scores.get(piece, unknown_score) for piece in self._pieces
        ]
        # Failure links point to the longest proper suffix that is a state, output links to the longest that is a piece.
        self._failures, self._outputs = [0] * len(self._pieces), [0] * len(self._pieces)
        self._link()
        self._allowed: dict[int, bool] = {}
        self._histories: dict[str, list[tuple[float, str, str]]] = {}

    def best_pieces(self, text: str) -> list[str]:
        """Return the best segmentation of ``text``. Each out-of-vocabulary character becomes its own piece."""
        if self._symbol is None:
            return self._viterbi(text)
        parts = self._symbol.split(text)
        return [
            piece
            for i, part in enumerate(parts)
            for piece in ([part] if i % 2 else self._viterbi(part))
        ]

    def _viterbi(self, text: str) -> list[str]:
        children = self._children
        failure_links = self._failures
        output_links = self._outputs
        pieces = self._pieces
        scores = self._state_scores
        lookup_pair = self._allowed.get
        num_states = len(pieces)
        best_scores, backpointers, state = [0.0], [0], 0
        for character in text:
            while state and character not in children[state]:
                state = failure_links[state]
            state = children[state].get(character, 0)
            score = _NEG_INF if state else best_scores[-1] + scores[0]
            best_match = 0
            match = state if pieces[state] else output_links[state]
            while match:
                start = -len(pieces[match])
                if self._by_merging:
                    pair_key = backpointers[start] * num_states + match
                    if (is_allowed := lookup_pair(pair_key)) or (
                        is_allowed is None and self._remember(pair_key)
                    ):
                        score = best_scores[start] + scores[match]
                        best_match = match
                        break
                elif (candidate_score := best_scores[start] + scores[match]) > score:
                    score, best_match = candidate_score, match
                match = output_links[match]
            best_scores.append(score)
            backpointers.append(best_match)

        segments, end = [], len(text)
        while end:
            segments.append(pieces[backpointers[end]] or text[end - 1])
            end -= len(segments[-1])
        return segments[::-1]

    def _remember(self, pair_key: int) -> bool:
        if len(self._allowed) >= PAIR_CACHE_SIZE:
            self._allowed.clear()
        left, right = divmod(pair_key, len(self._pieces))
        return self._allowed.setdefault(
            pair_key, self._stay_apart(self._pieces[left], self._pieces[right])
        )

    def _stay_apart(self, left: str, right: str) -> bool:
        """Replay the BPE merges of two adjacent pieces and check that no merge across their boundary takes priority."""
        right_history = self._history(right)
        if not left or right_history[-1][1] != right:
            return right_history[-1][1] == right
        left_history = self._history(left)
        left_idx = 0
        right_idx = 0
        while True:
            (left_priority, _, left_tail), (right_priority, right_head, _) = (
                left_history[left_idx],
                right_history[right_idx],
            )
            boundary_priority = self._scores.get(left_tail + right_head, _NEG_INF)
            if (
                boundary_priority > left_priority
                and boundary_priority >= right_priority
            ):
                return False
            if right_priority > left_priority:
                right_idx += 1
            elif left_priority > _NEG_INF:
                left_idx += 1
            else:
                return True

    def _history(self, piece: str) -> list[tuple[float, str, str]]:
        """Return (next merge priority, first part, last part) for each BPE step over a piece's characters.

        The highest-priority merge is applied first, and ties go to the leftmost.
        """
        history = self._histories.get(piece)
        if history is None:
            history = self._histories.setdefault(piece, [])
            parts = list(piece)
            priority = 0.0
            while priority > _NEG_INF:
                priorities = [
                    *(
                        self._scores.get(a + b, _NEG_INF)
                        for a, b in itertools.pairwise(parts)
                    ),
                    _NEG_INF,
                ]
                priority = max(priorities)
                history.append((priority, parts[0], parts[-1]))
                merge_idx = priorities.index(priority)
                parts[merge_idx : merge_idx + 2] = [
                    "".join(parts[merge_idx : merge_idx + 2])
                ]
        return history

    def _insert(self, piece: str) -> None:
        state = 0
        for character in piece:
            state = self._children[state].setdefault(character, len(self._children))
            if state == len(self._children):
                self._children.append({})
                self._pieces.append("")
        self._pieces[state] = piece

    def _link(self) -> None:
        queue = deque(self._children[0].values())
        while queue:
            parent = queue.popleft()
            for character, state in self._children[parent].items():
                suffix = self._failures[parent]
                while suffix and character not in self._children[suffix]:
                    suffix = self._failures[suffix]
                suffix = self._failures[state] = self._children[suffix].get(
                    character, 0
                )
                self._outputs[state] = (
                    suffix if self._pieces[suffix] else self._outputs[suffix]
                )
                queue.append(state)
