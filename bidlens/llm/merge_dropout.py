"""SentencePiece encoding with seeded BPE-dropout, and decoding.

A BPE model keeps a priority queue of adjacent symbols that form a piece and always merges the highest-scoring
pair, breaking ties by leftmost position. With dropout (Provilkov et al., 2020) a popped pair is sometimes
skipped instead, so one text has many segmentations. Here a keyed hash makes that choice deterministic.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, lit, xxhash64

from bidlens.llm.arrays import (
    IntegerMap,
    lengths_to_offsets,
    mix64,
    mix64_scalar,
    concat_ranges,
)
from bidlens.llm.batches import (
    MAX_SLICE_BYTES,
    list_array,
    slice_by_size,
    struct_array,
    slice_texts,
)
from bidlens.llm.shipping import ship_code
from bidlens.llm.tables import clean_text, with_struct_fields
from bidlens.llm.vocabulary import PreTokens, Vocabulary, utf8_lengths

# Length bucket boundaries for vectorized merging. Longer pre-tokens fall back to one heap each.
_WIDTHS = (1, 3, 4, 6, 8, 12, 16, 32, 64)

_ID_BITS = 24
_ABSORBED = -1


@dataclass(frozen=True)
class _Symbols:
    """Per-character state: the ``piece`` starting there, the ``previous`` piece's start, and the ``proposed`` merge."""

    piece: np.ndarray
    previous: np.ndarray
    proposed: np.ndarray


class MergeEncoder:
    """BPE encoder that stores a vocabulary's merges as lookup tables for vectorized encoding."""

    def __init__(self, vocabulary: Vocabulary):
        if not vocabulary.is_merge_model:
            raise ValueError("merge dropout needs a model of the merge (BPE) type")
        self._vocabulary = vocabulary
        self._none = vocabulary.size
        ids = vocabulary.ids

        self._lengths = np.ones(self._none + 1, np.int64)
        self._lengths[list(ids.values())] = list(map(len, ids))
        char_ids = {
            ord(piece): piece_id for piece, piece_id in ids.items() if len(piece) == 1
        }
        self._characters = np.full(max(char_ids) + 2, self._none, np.int64)
        self._characters[list(char_ids)] = list(char_ids.values())

        splits = (
            (piece[:pos], piece[pos:]) for piece in ids for pos in range(1, len(piece))
        )
        merges = {
            ids[a] << _ID_BITS | ids[b]: ids[a + b]
            for a, b in splits
            if a in ids and b in ids
        }
        self._merges, self._merge_table = merges, IntegerMap(merges, self._none)

        # A queue entry is a merge's scaled rank plus its offset in the pre-token, so the minimum is the next merge.
        ranks = np.unique(np.append(-vocabulary.scores, np.inf), return_inverse=True)[1]
        self._turns = (ranks * _WIDTHS[-1]).astype(np.int32)

    def encode(
        self, texts: list[str], keys: np.ndarray, dropout: float
    ) -> pa.ListArray:
        """Return the piece ids of each text. ``keys`` holds an unsigned 64-bit hash key per text."""
        pre_tokens = self._vocabulary.pre_tokens(texts)
        starts = pre_tokens.bounds[:-1]
        ends = pre_tokens.bounds[1:]
        pieces = self._characters.take(pre_tokens.codes, mode="clip")
        symbols = _Symbols(
            pieces,
            np.arange(len(pieces)) - 1,
            self._merge_table[pieces << _ID_BITS | np.roll(pieces, -1)],
        )
        symbols.proposed[ends - 1] = self._none

        # A merge is hashed as key + (position in its text << _ID_BITS) + piece, independent of the rest of the batch.
        keys = keys - (pre_tokens.text_bounds[:-1] << _ID_BITS).view(np.uint64)
        keys = np.repeat(keys, np.diff(np.searchsorted(starts, pre_tokens.text_bounds)))
        drop_threshold = round(dropout * 2**32)
        lengths = ends - starts
        for prev_width, width in pairwise(_WIDTHS):
            bucket = np.flatnonzero((lengths > prev_width) & (lengths <= width))
            self._merge_side_by_side(
                symbols,
                starts[bucket],
                ends[bucket],
                keys[bucket],
                width,
                drop_threshold,
            )
        for idx in np.flatnonzero(lengths > _WIDTHS[-1]):
            key = int(keys[idx]) + (int(starts[idx]) << _ID_BITS)
            span = slice(starts[idx], ends[idx])
            pieces[span] = self._merge_by_heap(
                pieces[span].tolist(), key, drop_threshold
            )
        return self._with_byte_fallback(pieces, pre_tokens)

    def _merge_side_by_side(
        self,
        symbols: _Symbols,
        starts: np.ndarray,
        ends: np.ndarray,
        keys: np.ndarray,
        width: int,
        drop_threshold: int,
    ) -> None:
        """Apply vectorized merges in place. Each pre-token's queue is a matrix column, and each step pops them all."""
        sentinel = self._turns[self._none]
        offsets = np.arange(width, dtype=np.int32)[:, None]
        queues = (
            self._turns[symbols.proposed[np.minimum(starts + offsets, ends - 1)]]
            + offsets
        )
        while (active := np.flatnonzero((top := queues.min(axis=0)) < sentinel)).size:
            offset = top[active] % _WIDTHS[-1]
            queues[offset, active] = sentinel
            pos = starts[active] + offset
            merged = symbols.proposed[pos]
            keep_mask = (
                mix64(keys[active] + (pos << _ID_BITS | merged).view(np.uint64)) >> 32
                >= drop_threshold
            )
            active = active[keep_mask]
            pos = pos[keep_mask]
            merged = merged[keep_mask]

            start = starts[active]
            right_pos = pos + self._lengths[symbols.piece[pos]]
            next_pos = pos + self._lengths[merged]
            symbols.piece[pos], symbols.piece[right_pos] = merged, _ABSORBED
            queues[right_pos - start, active] = sentinel
            has_next = next_pos < ends[active]
            symbols.previous[next_pos[has_next]] = pos[has_next]
            for has_neighbour, left, right in (
                (pos > start, symbols.previous[pos], pos),
                (has_next, pos, next_pos),
            ):
                pair_idx = np.flatnonzero(has_neighbour)
                left, offset = left[pair_idx], left[pair_idx] - start[pair_idx]
                candidates = self._merge_table[
                    symbols.piece[left] << _ID_BITS | symbols.piece[right[pair_idx]]
                ]
                symbols.proposed[left] = candidates
                queues[offset, active[pair_idx]] = self._turns[candidates] + offset

    def _merge_by_heap(
        self, pieces: list[int], key: int, drop_threshold: int
    ) -> list[int]:
        """Apply the same merges as the vectorized path to one long pre-token, using a heap in O(n log n) time."""
        size = len(pieces)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        heap = []

        def push_candidate(left: int, right: int) -> None:
            if (
                left >= 0
                and right < size
                and (pair := pieces[left] << _ID_BITS | pieces[right]) in self._merges
            ):
                heapq.heappush(
                    heap, (int(self._turns[self._merges[pair]]), left, right, pair)
                )

        for pos in range(size - 1):
            push_candidate(pos, pos + 1)
        while heap:
            _, left, right, pair = heapq.heappop(heap)
            is_current = pair == pieces[left] << _ID_BITS | pieces[right]
            if (
                is_current
                and mix64_scalar(key + (left << _ID_BITS | self._merges[pair])) >> 32
                >= drop_threshold
            ):
                pieces[left], pieces[right] = self._merges[pair], _ABSORBED
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(prev_pos[left], left)
                push_candidate(left, next_pos[left])
        return pieces

    def _with_byte_fallback(
        self, pieces: np.ndarray, pre_tokens: PreTokens
    ) -> pa.ListArray:
        positions = np.flatnonzero(pieces != _ABSORBED)
        ids = pieces[positions].astype(np.int32)
        is_unknown = ids == self._none
        code_points = pre_tokens.codes[positions[is_unknown]]
        repeats = np.ones(len(ids), np.int64)
        repeats[is_unknown] = utf8_lengths(code_points)
        ids = np.repeat(ids, repeats)
        utf8_bytes = np.frombuffer(
            code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[ids == self._none] = self._vocabulary.byte_ids[utf8_bytes]
        return list_array(
            ids,
            lengths_to_offsets(repeats)[
                np.searchsorted(positions, pre_tokens.text_bounds)
            ],
        )


class PieceDecoder:
    """Decoder that maps each piece id of a vocabulary to its bytes."""

    def __init__(self, vocabulary: Vocabulary):
        piece_bytes = [b""] * vocabulary.size + ["�".encode()]
        for piece, piece_id in vocabulary.ids.items():
            piece_bytes[piece_id] = piece.encode()
        for byte, piece_id in enumerate(vocabulary.byte_ids):
            piece_bytes[piece_id] = bytes([byte])
        self._bytes = np.frombuffer(b"".join(piece_bytes), np.uint8)
        self._lengths = np.array(list(map(len, piece_bytes)))
        self._starts = lengths_to_offsets(self._lengths)
        self._invalid = vocabulary.size
        self._added = " " if vocabulary.adds_space else ""

    def decode(self, sequences: pa.ListArray) -> list[str]:
        """Decode each list of piece ids to text. The lists must be non-null."""
        ids = sequences.flatten().fill_null(self._invalid).to_numpy()
        ids = np.where((ids < 0) | (ids > self._invalid), self._invalid, ids)
        lengths = self._lengths[ids]
        utf8_bytes = self._bytes[concat_ranges(self._starts[ids], lengths)].tobytes()
        offsets = lengths_to_offsets(lengths)[
            lengths_to_offsets(pc.list_value_length(sequences).to_numpy())
        ]
        texts = (
            utf8_bytes[start:end].decode(errors="replace")
            for start, end in pairwise(offsets)
        )
        return [text.removeprefix(self._added) for text in texts]


def encode_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    dropout: float = 0.1,
    seed: int = 0,
    verify: bool = False,
) -> DataFrame:
    """Tokenize ``text`` into a ``piece_ids`` column, without a shuffle.

    A merge is skipped with probability ``dropout``, based on a hash of ``seed``, ``doc_id``, its position and
    its piece. The segmentation of a text therefore varies by id and seed, while duplicate rows get the same
    result. With no dropout the ids match SentencePiece's. Null or empty text yields no pieces, long text is not
    truncated, and a null id is hashed like any other. Other columns pass through, except that those named like
    an output column are overwritten. Empty input gives empty output.

    ``verify`` also decodes the ids and adds ``lossless``: whether the text round-trips.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must be from 0 to 1")
    ship_code()
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(
        (MergeEncoder(vocabulary), PieceDecoder(vocabulary))
    )

    @arrow_udf("piece_ids array<int>, lossless boolean")
    def encode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        encoder, decoder = broadcast_codec.value
        for batch, keys in batches:
            for chunk in slice_texts(batch):
                texts = batch[chunk].to_pylist()
                ids = encoder.encode(
                    texts, keys[chunk].to_numpy().view(np.uint64), dropout
                )
                lossless = (
                    map(str.__eq__, texts, decoder.decode(ids))
                    if verify
                    else [None] * len(texts)
                )
                yield struct_array(
                    piece_ids=ids, lossless=pa.array(lossless, pa.bool_())
                )

    encoded = encode(clean_text(), xxhash64(lit(seed), "doc_id"))
    return with_struct_fields(docs, encoded, "piece_ids", *["lossless"] * verify)


def decode_pieces(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``piece_ids`` into a ``text`` column.

    Null arrays and control pieces decode to the empty string. Null or unknown ids and invalid UTF-8 bytes
    become U+FFFD.
    """
    ship_code()
    broadcast_decoder = df.sparkSession.sparkContext.broadcast(PieceDecoder(vocabulary))

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in slice_by_size(
                pc.list_value_length(batch).to_numpy(), MAX_SLICE_BYTES
            ):
                yield pa.array(
                    broadcast_decoder.value.decode(batch[chunk]), pa.string()
                )

    return df.withColumn(
        "text", decode(coalesce(col("piece_ids").try_cast("array<int>"), array()))
    )
