"""Score texts for toxicity using fuzzy lexicon matches weighted by context.

Every word is matched against the lexicon, allowing for misspellings. A context window around each match
distinguishes abuse from quotation: quoted or reported insults are down-weighted, and those directed at
the reader are up-weighted. A logistic model converts a text's aggregated evidence into its score.
"""

import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from bidlens.llm.batches import struct_array, make_text_udf
from bidlens.llm.fuzzy_lexicon import FuzzyLexicon, Term
from bidlens.llm.logistic import sigmoid
from bidlens.llm.tables import clean_text, with_struct_fields
from bidlens.llm.words import split_words

# Characters treated as part of a word when they appear between letters, as in "st*pid".
MASK_CHARS = "*@$!"

# Context window size in characters on each side of a match, and the maximum distance to a cue in words.
WINDOW_CHARACTERS, WINDOW_WORDS = 120, 4

# Match weight multipliers: per edit, and for quotation, reported speech and second-person context.
PER_EDIT = 0.8
IN_QUOTES = 0.3
REPORTED = 0.4
AIMED = 1.5

# Cue words for reported speech and second-person address in English, German, French and Spanish.
_REPORTED_SPEECH_WORDS = frozenset(
    """called calling insult quote quoted said says shouted slur term word words wrote beleidigung nannte sagte schrieb
    wort zitat citation dit insulte mot traité écrit dijo escribió insulto llamó palabra""".split()
)
_SECOND_PERSON_WORDS = frozenset(
    "you your yourself bist dein deine dich toi tu vous eres tú usted".split()
)

_WORD = re.compile(r"\w+")
_OPEN_QUOTE = re.compile(
    r"""(?:[„«]|(?<![^\s(:\[])["“‘'»](?=\S))(?:[^"“”«»'’]|(?<=\w)['’](?=\w))*+\Z"""
)
_CLOSING_QUOTE = re.compile(r"""["“”«»]|['’](?!\w)""")


def context_factor(text: str, start: int, end: int) -> float:
    """Return the weight multiplier for the match at ``text[start:end]``, based on its context on the same line."""
    left_context = (
        text[max(start - WINDOW_CHARACTERS, 0) : start].rpartition("\n")[2].lower()
    )
    right_context = text[end : end + WINDOW_CHARACTERS].partition("\n")[0].lower()
    opening_quote = _OPEN_QUOTE.search(left_context)
    closing_quote = opening_quote and _CLOSING_QUOTE.search(right_context)
    if closing_quote:
        left_context = left_context[: opening_quote.start()]
        right_context = right_context[closing_quote.end() :]
    left_words = _WORD.findall(left_context)[-WINDOW_WORDS:]
    right_words = _WORD.findall(right_context)[:WINDOW_WORDS]
    if closing_quote:
        return IN_QUOTES * (
            1
            if _REPORTED_SPEECH_WORDS.isdisjoint(left_words + right_words)
            else REPORTED
        )
    if not _SECOND_PERSON_WORDS.isdisjoint(left_words + right_words):
        return AIMED
    return 1.0 if _REPORTED_SPEECH_WORDS.isdisjoint(left_words) else REPORTED


@dataclass(frozen=True)
class Evidence:
    """Per-text statistics: total match weight (``amount``), match counts by category, and word count."""

    amount: np.ndarray
    n_matches: np.ndarray
    n_misspelled: np.ndarray
    n_quoted: np.ndarray
    n_words: np.ndarray

    def features(self) -> np.ndarray:
        """Build a feature row per text: an intercept and the log-scaled match weight, in total and per 100 words."""
        density = 100 * self.amount / np.maximum(self.n_words, 100)
        return np.column_stack(
            [np.ones(len(density)), np.log1p(self.amount), np.log1p(density)]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and weights for ``Evidence.features``. By default, one plain insult flags a short text as toxic."""

    terms: tuple[Term, ...]
    weights: tuple[float, ...] = (-3.0, 2.5, 2.5)


@lru_cache(maxsize=2)
def automaton_for(terms: tuple[Term, ...]) -> FuzzyLexicon:
    """Return the lexicon's automaton, cached per worker process so that its states are built only once."""
    return FuzzyLexicon(terms)


def gather_evidence(texts: list[str], terms: tuple[Term, ...]) -> Evidence:
    """Match every word against the lexicon and weight each match by its term, edit distance and context."""
    words = split_words(texts, MASK_CHARS)
    term_idx, edits = automaton_for(terms).match(words.letters, words.lengths)
    weights = np.array([*(term.weight for term in terms), 0.0])[term_idx]

    matches = np.flatnonzero(weights)
    spans = zip(
        words.text_index[matches],
        words.start_in_text[matches],
        (words.start_in_text + words.lengths)[matches],
    )
    # Ignore all-digit tokens, even if their digits resemble letters.
    factors = np.array(
        [
            0 if texts[i][start:end].isdigit() else context_factor(texts[i], start, end)
            for i, start, end in spans
        ]
    )
    matches = matches[factors > 0]
    factors = factors[factors > 0]

    def count(word_idx: np.ndarray) -> np.ndarray:
        return np.bincount(words.text_index[word_idx], minlength=len(texts))

    total_weight = np.bincount(
        words.text_index[matches],
        weights[matches] * PER_EDIT ** edits[matches] * factors,
        len(texts),
    )
    n_words = np.bincount(words.text_index, minlength=len(texts))
    return Evidence(
        total_weight,
        count(matches),
        count(matches[edits[matches] > 0]),
        count(matches[factors < 1]),
        n_words,
    )


def _scores(model: ToxicityModel) -> Column:
    def score_batch(texts: list[str]) -> pa.Array:
        evidence = gather_evidence(texts, model.terms)
        return struct_array(
            score=sigmoid(evidence.features() @ model.weights),
            n_matches=evidence.n_matches,
            n_misspelled=evidence.n_misspelled,
            n_quoted=evidence.n_quoted,
        )

    return make_text_udf(
        score_batch, "score double, n_matches long, n_misspelled long, n_quoted long"
    )(clean_text())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 for each ``text``, plus ``n_matches``, ``n_misspelled`` and ``n_quoted``.

    Scores depend only on the text and require no shuffle. Null or empty text scores the same as text with no
    matches, long texts are not truncated, and duplicate rows get identical scores. Other columns are
    preserved, but any with an output column's name are overwritten. Empty input produces empty output.
    """
    return with_struct_fields(
        docs, _scores(model), "score", "n_matches", "n_misspelled", "n_quoted"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Drop rows whose ``score_toxicity`` score is at or above ``threshold``, leaving the rest unchanged."""
    return docs.where(_scores(model)["score"] < threshold)
