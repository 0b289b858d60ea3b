"""Fuzzy-match words against a lexicon using a Levenshtein automaton intersected with the lexicon's trie.

Each state is the set of trie nodes reachable from the letters read so far, each with its minimum edit
distance. States are built lazily and cached as rows of a transition table, so all words in a batch
advance with one lookup per letter. Most words exit the automaton within four letters.

Transposing two adjacent letters counts as one edit, as does repeating a letter any number of times.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from bidlens.llm.arrays import lengths_to_offsets

# Characters substituted for letters to evade filters. Mapping one back to its letter does not count as an edit.
HOMOGLYPHS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}

# Minimum term lengths at which one edit and two edits are allowed.
ONE_EDIT_FROM, TWO_EDITS_FROM = 5, 9

NO_TERM = -1
_UNMADE, _DEAD, _START = -1, 0, 1
_HOMOGLYPH_TABLE = str.maketrans(HOMOGLYPHS)
_REPEATED_CHARS = re.compile(r"(.)\1\1+")

# A stem ends in a dedicated leaf, reached by an epsilon edge. Trailing letters cost nothing only at that leaf,
# so they never lead to a longer term or match a whole-word term with the same spelling as the stem.
_WILDCARD_SUFFIX = ""


@dataclass(frozen=True, order=True)
class Term:
    """A lowercase word or, if ``is_stem`` is set, a prefix that matches every word starting with it.

    A term with ``weight`` 0 is an allowlisted word that resembles another term or starts with its stem,
    such as "scumble". It requires an exact match.
    """

    spelling: str
    is_stem: bool = False
    weight: float = 1.0

    @property
    def max_edits(self) -> int:
        """The maximum number of insertions, deletions, substitutions or transpositions allowed in a match."""
        length = len(self.spelling) if self.weight else 0
        return (length >= ONE_EDIT_FROM) + (length >= TWO_EDITS_FROM)

    def includes(self, other: "Term") -> bool:
        """Return whether this term covers every word that ``other`` covers."""
        return (
            other.spelling.startswith(self.spelling) if self.is_stem else other == self
        )


def _collapse_repeats(
    letters: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Limit runs of the same letter within a word to two, and return the updated letters and word offsets."""
    is_repeat = np.zeros(len(letters), bool)
    is_repeat[1:] = letters[1:] == letters[:-1]
    is_repeat[offsets[:-1]] = False
    drop_indices = np.flatnonzero(is_repeat[1:] & is_repeat[:-1]) + 1
    return np.delete(letters, drop_indices), offsets - np.searchsorted(
        drop_indices, offsets
    )


class FuzzyLexicon:
    """Finds each word's closest term by edit distance. Ties prefer non-stems, then higher weight, then lower index."""

    def __init__(self, terms: Sequence[Term]):
        self.terms = list(terms)
        # Per trie node: its children by letter, the terms that end there, and the largest max_edits in its subtree.
        self._children = [{}]
        self._ending = [[]]
        self._slack = [0]
        for term_id, term in enumerate(self.terms):
            self._insert(term_id, term)

        # Midway through a transposition, a state holds the negated id of the target node.
        self._swaps_from = [[] for _ in self._children]
        self._swap_ends = {}
        for node, children in enumerate(self._children):
            for first, child in children.items():
                for second, target in self._children[child].items():
                    if second not in (first, _WILDCARD_SUFFIX) and self._slack[target]:
                        self._swaps_from[node].append((second, -target))
                        self._swap_ends[-target] = first

        # Letters that appear in no term are equivalent and share the first column of the transition table.
        self._alphabet = [
            "",
            *sorted(
                {letter for children in self._children for letter in children if letter}
            ),
        ]
        columns = {
            letter: column for column, letter in enumerate(self._alphabet) if letter
        }
        columns |= {
            homoglyph: columns.get(letter, 0)
            for homoglyph, letter in HOMOGLYPHS.items()
        }
        self._columns = np.zeros(ord(max(columns)) + 2, np.int32)
        self._columns[list(map(ord, columns))] = list(columns.values())

        self._states, self._numbers = [], {}
        self._steps = np.full((2, len(self._alphabet)), _UNMADE, np.int32)
        self._verdicts = np.zeros((2, 2), np.int32)
        self._state_for({})
        self._state_for({0: 0})

    def _insert(self, term_id: int, term: Term) -> None:
        path = [0]
        for letter in [
            *_REPEATED_CHARS.sub(r"\1\1", term.spelling).translate(_HOMOGLYPH_TABLE),
            *[_WILDCARD_SUFFIX] * term.is_stem,
        ]:
            path.append(
                self._children[path[-1]].setdefault(letter, len(self._children))
            )
            if path[-1] == len(self._children):
                self._children.append({})
                self._ending.append([])
                self._slack.append(0)
        self._ending[path[-1]].append(term_id)
        for node in path:
            self._slack[node] = max(self._slack[node], term.max_edits)

    def _state_for(self, edits_by_node: dict[int, int]) -> int:
        """Add all nodes reachable by deletions, then return the id of the resulting state, creating it if needed."""
        queue = [node for node in edits_by_node if node >= 0]
        for node in queue:
            for label, child in self._children[node].items():
                cost = edits_by_node[node] + (label != _WILDCARD_SUFFIX)
                if cost <= min(
                    self._slack[child], edits_by_node.get(child, np.inf) - 1
                ):
                    edits_by_node[child] = cost
                    queue.append(child)
        state_id = self._numbers.setdefault(
            frozenset(edits_by_node.items()), len(self._states)
        )
        if state_id == len(self._states):
            if state_id == len(self._steps):
                self._steps = np.vstack(
                    [self._steps, np.full_like(self._steps, _UNMADE)]
                )
                self._verdicts = np.vstack([self._verdicts, self._verdicts])
            self._states.append(edits_by_node)
            self._verdicts[state_id] = self._closest_term(edits_by_node)
        return state_id

    def _closest_term(self, edits_by_node: dict[int, int]) -> tuple[int, int]:
        def sort_key(match: tuple[int, int]) -> tuple:
            term_id, edits = match
            return (
                edits,
                self.terms[term_id].is_stem,
                -self.terms[term_id].weight,
                term_id,
            )

        candidates = (
            (term_id, edits)
            for node, edits in edits_by_node.items()
            if node >= 0
            for term_id in self._ending[node]
        )
        matches = [
            (term_id, edits)
            for term_id, edits in candidates
            if edits <= self.terms[term_id].max_edits
        ]
        return min(matches, key=sort_key, default=(NO_TERM, 0))

    def _moves(self, node: int, letter: str) -> list[tuple[int, int]]:
        """Return the (target, edit cost) transitions on a letter from a node or a partial transposition."""
        if node < 0:
            return [(-node, 0)] if letter == self._swap_ends[node] else []
        is_stem_leaf = any(
            self.terms[term_id].is_stem for term_id in self._ending[node]
        )
        child_transitions = [
            (child, int(letter != label))
            for label, child in self._children[node].items()
        ]
        transpositions = [
            (target, 1) for label, target in self._swaps_from[node] if letter == label
        ]
        return [(node, int(not is_stem_leaf)), *child_transitions, *transpositions]

    def _step(self, state_id: int, letter: str) -> int:
        edits_by_node = {}
        for node, edits in self._states[state_id].items():
            for target, cost in self._moves(node, letter):
                if edits + cost <= edits_by_node.get(target, self._slack[abs(target)]):
                    edits_by_node[target] = edits + cost
        return self._state_for(edits_by_node)

    def match(
        self, letters: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the closest term's index (or ``NO_TERM``) and the edit distance for each word.

        Words are given as concatenated code points and must be non-empty.
        """
        letters, offsets = _collapse_repeats(letters, lengths_to_offsets(lengths))
        columns = self._columns.take(letters, mode="clip")
        final_states = np.full(len(lengths), _DEAD)
        word_ids = np.arange(len(lengths))
        positions = offsets[:-1]
        states = np.full(len(lengths), _START)
        while word_ids.size:
            cells = states * len(self._alphabet) + columns[positions]
            for cell in np.unique(
                cells[self._steps.ravel()[cells] == _UNMADE]
            ).tolist():
                source, column = divmod(cell, len(self._alphabet))
                target = self._step(source, self._alphabet[column])
                self._steps[source, column] = target
            states = self._steps.ravel()[cells]
            positions = positions + 1
            is_finished = positions == offsets[word_ids + 1]
            final_states[word_ids[is_finished]] = states[is_finished]
            active = np.flatnonzero(~is_finished & (states != _DEAD))
            word_ids = word_ids[active]
            positions = positions[active]
            states = states[active]
        return self._verdicts[final_states, 0], self._verdicts[final_states, 1]
