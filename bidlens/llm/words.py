"""Word tokenization. A word is a lowercased run of letters, digits and combining marks.

``extract_words`` implements this for Spark columns and ``split_words`` for NumPy code.
"""

import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, regexp_extract_all

from bidlens.llm.arrays import lengths_to_offsets, hash_segments

WORD_PATTERN = r"[\p{L}\p{N}\p{M}]+"

# Unicode has no letters or digits at or above this code point.
_CODE_POINT_LIMIT = 0x34000


def extract_words(text: Column) -> Column:
    """Tokenize a text column into an array of lowercase words."""
    return regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)


def code_points(text: str) -> np.ndarray:
    """Convert a string to an array of code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


@cache
def _lowercase_table() -> np.ndarray:
    """Build a lookup table mapping each code point to its lowercase form, or to 0 for non-word characters."""
    characters = map(chr, range(_CODE_POINT_LIMIT + 1))
    return np.array(
        [
            ord(c.lower()[0]) if unicodedata.category(c)[0] in "LNM" else 0
            for c in characters
        ],
        np.uint32,
    )


@dataclass(frozen=True)
class Words:
    """Words from a batch of texts, concatenated in ``letters``. The other arrays have one entry per word."""

    letters: np.ndarray
    lengths: np.ndarray
    text_index: np.ndarray
    start_in_text: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_segments(self.letters, self.lengths)


def split_words(texts: list[str], infix_chars: str = "") -> Words:
    """Split texts into words. Each of ``infix_chars`` is part of a word when between two word characters."""
    codes = code_points(" ".join(["", *texts, ""]))
    letters = _lowercase_table().take(codes, mode="clip")
    for infix_code in map(ord, infix_chars):
        positions = np.flatnonzero(codes == infix_code)
        letters[
            positions[(letters[positions - 1] > 0) & (letters[positions + 1] > 0)]
        ] = infix_code

    in_word = letters > 0
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = boundaries[::2], boundaries[1::2]
    text_offsets = lengths_to_offsets([len(text) + 1 for text in texts])
    text_index = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, text_offsets))
    )
    return Words(
        letters[in_word], ends - starts, text_index, starts - text_offsets[text_index]
    )
