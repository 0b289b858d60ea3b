"""Count tokens under a unigram model, using a trie to share Viterbi computation across common prefixes.

The most likely segmentation of a prefix does not depend on what follows it. Each task therefore inserts
the distinct pre-tokens of its texts into a trie, level by level, and computes the forward score once per
node. A pre-token's terminal node stores its token count, and these counts are summed per text.
"""

from collections.abc import Iterable
from itertools import count
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from bidlens.llm.arrays import IntegerMap, sum_segments
from bidlens.llm.batches import struct_array, make_text_udf
from bidlens.llm.tables import clean_text, with_struct_fields
from bidlens.llm.vocabulary import PreTokens, Vocabulary, utf8_lengths

# Scores are fixed-point integers with this many units per nat, so that sums and ties are exact.
SCORE_SCALE = 1_000_000

# As in SentencePiece, an out-of-vocabulary character scores this many nats below the rarest piece.
UNKNOWN_PENALTY = 10

# Longer pre-tokens would share few trie levels with others, so they fall back to a plain forward pass.
TRIE_DEPTH = 128

_CODE_BITS = 21
_DEAD, _ROOT = 0, 1
_UNREACHABLE_SCORE = -(2**62)


def piece_scores(vocabulary: Vocabulary) -> dict[str, int]:
    """Return piece log-probabilities scaled by ``SCORE_SCALE``. Merge models have only ranks, so Zipf's law is used."""
    scores = vocabulary.scores[list(vocabulary.ids.values())]
    if vocabulary.is_merge_model:
        ranks = np.searchsorted(np.sort(-scores), -scores) + 1
        scores = -np.log(ranks * np.sum(1 / ranks))
    return dict(
        zip(
            vocabulary.ids,
            np.round(scores * SCORE_SCALE).astype(np.int64).tolist(),
            strict=True,
        )
    )


def _deduplicate_pre_tokens(pre_tokens: PreTokens) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence of each distinct pre-token, and the inverse index of every pre-token."""
    buffers = [
        None,
        pa.py_buffer(pre_tokens.bounds * pre_tokens.codes.itemsize),
        pa.py_buffer(pre_tokens.codes),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(pre_tokens.bounds) - 1, buffers
    ).dictionary_encode()
    inverse = encoded.indices.to_numpy()
    unique_idx = np.empty(len(encoded.dictionary), np.int64)
    unique_idx[inverse] = np.arange(len(inverse))
    return unique_idx, inverse


class UnigramCounter:
    """Token counter backed by an automaton whose states are the prefixes of the vocabulary's pieces."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        scores = piece_scores(vocabulary)
        states = {"": _ROOT}
        transitions = {}
        for piece in scores:
            for i, character in enumerate(piece):
                next_state = states.setdefault(piece[: i + 1], len(states) + 1)
                transitions[states[piece[:i]] << _CODE_BITS | ord(character)] = (
                    next_state
                )
        self._beginnings = {prefix: scores.get(prefix) for prefix in states}
        self._steps = IntegerMap(transitions, _DEAD)
        self._scores = np.array(
            [
                _UNREACHABLE_SCORE,
                *(scores.get(prefix, _UNREACHABLE_SCORE) for prefix in states),
            ]
        )
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY * SCORE_SCALE

    def count(self, texts: list[str]) -> pa.StructArray:
        """Return the token count and log-probability of each text's most likely segmentation."""
        pre_tokens = self._vocabulary.pre_tokens(texts)
        unique_idx, inverse = _deduplicate_pre_tokens(pre_tokens)
        n_tokens, scores = self._terminals(
            pre_tokens.codes,
            pre_tokens.bounds[unique_idx],
            pre_tokens.bounds[unique_idx + 1],
        )
        text_offsets = np.searchsorted(pre_tokens.bounds, pre_tokens.text_bounds)
        log_probability = sum_segments(scores[inverse], text_offsets) / SCORE_SCALE
        return struct_array(
            n_tokens=sum_segments(n_tokens[inverse], text_offsets),
            log_probability=log_probability,
        )

    def _terminals(
        self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the token count and score at each pre-token's terminal trie node.

        Each trie level is three matrices with a row per node and a column per recent ancestor, the node itself
        last: the ancestor's best ``score`` and ``n_tokens``, and the ``state`` of a piece that starts there.
        """
        final_counts = np.zeros(len(starts), np.int64)
        final_scores = np.zeros(len(starts), np.int64)
        for i in np.flatnonzero(ends - starts > TRIE_DEPTH):
            final_scores[i], final_counts[i] = self._forward_pass(
                map(chr, codes[starts[i] : ends[i]])
            )

        pending = np.flatnonzero(ends - starts <= TRIE_DEPTH)
        node = np.zeros(len(pending), np.int64)
        state = np.array([[_ROOT]])
        score = np.array([[0]])
        n_tokens = np.array([[0]])
        for depth in count():
            if not pending.size:
                return final_counts, final_scores
            node, edges = pd.factorize(
                node << _CODE_BITS | codes[starts[pending] + depth]
            )
            parent, code = np.divmod(edges, 1 << _CODE_BITS)
            state, score, n_tokens = self._next_level(
                state[parent], score[parent], n_tokens[parent], code
            )

            is_terminal = starts[pending] + depth + 1 == ends[pending]
            final_counts[pending[is_terminal]] = n_tokens[node[is_terminal], -1]
            final_scores[pending[is_terminal]] = score[node[is_terminal], -1]
            pending = pending[~is_terminal]
            node = node[~is_terminal]

    def _forward_pass(self, characters: Iterable[str]) -> tuple[int, int]:
        """Compute the score and token count of one pre-token, using the same recurrence as the trie."""
        best, active_prefixes = (0, 0), []
        for character in characters:
            extended = (
                (prefix + character, *totals)
                for prefix, *totals in [*active_prefixes, ("", *best)]
            )
            active_prefixes = [
                entry for entry in extended if entry[0] in self._beginnings
            ]
            scored_prefixes = (
                (self._beginnings[prefix], score, n_tokens)
                for prefix, score, n_tokens in active_prefixes
            )
            candidates = [
                (score + log_prob, n_tokens + 1)
                for log_prob, score, n_tokens in scored_prefixes
                if log_prob is not None
            ]
            if self._beginnings.get(character) is None:
                candidates.append(
                    (best[0] + self._unknown_score, best[1] + len(character.encode()))
                )
            best = max(candidates, key=itemgetter(0))
        return best

    def _next_level(
        self,
        state: np.ndarray,
        score: np.ndarray,
        n_tokens: np.ndarray,
        code: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Extend each node's active piece prefixes by its character and select the best segmentation ending there."""
        rows, columns = np.nonzero(state)
        state[rows, columns] = self._steps[
            state[rows, columns] << _CODE_BITS | code[rows]
        ]
        log_probs = self._scores[state]
        unknown_idx = np.flatnonzero(log_probs[:, -1] == _UNREACHABLE_SCORE)
        log_probs[unknown_idx, -1] = self._unknown_score
        candidate_scores = score + log_probs
        candidate_counts = n_tokens + 1
        candidate_counts[unknown_idx, -1] += utf8_lengths(code[unknown_idx]) - 1

        best_idx = np.arange(len(code)), candidate_scores.argmax(axis=1)
        is_active = state.any(axis=0)
        return (
            np.column_stack([state[:, is_active], np.full(len(code), _ROOT)]),
            np.column_stack([score[:, is_active], candidate_scores[best_idx]]),
            np.column_stack([n_tokens[:, is_active], candidate_counts[best_idx]]),
        )


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, trie_bytes: int = 2 * 1024 * 1024
) -> DataFrame:
    """Add ``n_tokens`` and ``log_probability`` for the most likely segmentation of each ``text``, without a shuffle.

    Both are 0 for null or empty text. An out-of-vocabulary character counts as one token per UTF-8 byte, and
    ties go to the segmentation with the longer last piece. Batches of up to ``trie_bytes`` of text share a
    trie, which trades memory for speed without affecting results: longer texts are not truncated, and
    duplicate rows get identical counts. Other columns are preserved, but any with an output column's name
    are overwritten. Empty input produces empty output.
    """
    counter_bc = docs.sparkSession.sparkContext.broadcast(UnigramCounter(vocabulary))
    count_udf = make_text_udf(
        lambda texts: counter_bc.value.count(texts),
        "n_tokens long, log_probability double",
        trie_bytes,
    )
    return with_struct_fields(
        docs, count_udf(clean_text()), "n_tokens", "log_probability"
    )
