"""Bags (multisets) of word shingles for a batch of texts, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np

from bidlens.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    run_length_encode,
    mix64,
    concat_ranges,
)
from bidlens.llm.words import split_words

# Width of the hash used to compare shingles. The remaining bits of the 64-bit sort key hold the text index.
SHINGLE_BITS = 48


@dataclass(frozen=True)
class Bags:
    """A batch of shingle bags: their ``sizes`` and their distinct shingles with counts, sorted by bag and hash."""

    sizes: np.ndarray
    bag_index: np.ndarray
    shingles: np.ndarray
    weights: np.ndarray


def shingle_bags(texts: list[str], width: int) -> Bags:
    """Count the ``width``-word shingles in each text. A shorter text yields one shingle, or none if it has no words."""
    words = split_words(texts)
    word_counts = np.bincount(words.text_index, minlength=len(texts))
    sizes = np.where(word_counts > 0, np.maximum(word_counts - width + 1, 1), 0)

    # Zero-pad each text so that a short one still fills a shingle.
    text_offsets = lengths_to_offsets(word_counts + width - 1)
    padded_hashes = np.zeros(text_offsets[-1] + width, np.uint64)
    padded_hashes[concat_ranges(text_offsets[:-1], word_counts)] = words.hashes()
    rolling_hashes = np.zeros(text_offsets[-1], np.uint64)
    for offset in range(width):
        rolling_hashes = (
            rolling_hashes * GOLDEN_RATIO_64
            + padded_hashes[offset : offset + text_offsets[-1]]
        )

    hashes = mix64(rolling_hashes[concat_ranges(text_offsets[:-1], sizes)]) >> (
        64 - SHINGLE_BITS
    )
    text_indices = np.repeat(np.arange(len(texts), dtype=np.uint64), sizes)
    keys, weights = run_length_encode(np.sort(text_indices << SHINGLE_BITS | hashes))
    return Bags(
        sizes,
        (keys >> SHINGLE_BITS).astype(np.int64),
        keys & (2**SHINGLE_BITS - 1),
        weights,
    )
