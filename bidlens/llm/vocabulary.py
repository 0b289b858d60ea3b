"""SentencePiece vocabulary loading, and pre-tokenization at boundaries that no piece spans."""

import os
from dataclasses import dataclass
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from bidlens.llm.arrays import lengths_to_offsets
from bidlens.llm.words import code_points

DEFAULT_MODEL = "piece_bpe_32k.model"

# SentencePiece's whitespace marker.
SPACE_SIGN = "▁"

_PAIR_SLOTS = 1 << 22


def utf8_lengths(codes: np.ndarray) -> np.ndarray:
    """Return the UTF-8 byte length of each code point."""
    return 1 + np.searchsorted([0x80, 0x800, 0x10000], codes, "right")


def _hash_pairs(codes: np.ndarray) -> np.ndarray:
    return (codes[:-1] * 40503 + codes[1:]) & (_PAIR_SLOTS - 1)


@dataclass(frozen=True)
class PreTokens:
    """A batch of texts as one flat array of code points (``codes``), with pre-token and text offsets."""

    codes: np.ndarray
    bounds: np.ndarray
    text_bounds: np.ndarray


class Vocabulary:
    """A SentencePiece vocabulary with byte fallback, which encodes unknown characters as UTF-8 bytes.

    Texts are never normalised, because that is irreversible. For the same reason a literal ``SPACE_SIGN``
    is encoded as bytes, whereas SentencePiece itself would convert it to a space.
    """

    def __init__(self, model_file: bytes):
        model = SentencePieceProcessor(model_proto=model_file)
        self.size = model.vocab_size()
        self.scores = np.array(
            [model.get_score(piece_id) for piece_id in range(self.size)]
        )
        self.adds_space = model.normalize("a").startswith(SPACE_SIGN)
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not all(model.is_byte(piece_id) for piece_id in self.byte_ids.tolist()):
            raise ValueError(
                "the model has no byte fallback, so it cannot spell every text"
            )

        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        regular_ids = (
            piece_id
            for piece_id in range(self.size)
            if not any(check(piece_id) for check in special_checks)
        )
        self.ids = {
            model.id_to_piece(piece_id).replace(SPACE_SIGN, " "): piece_id
            for piece_id in regular_ids
        }

        # A hash collision only skips a split point, which does not change the segmentation.
        self._inside_a_piece = np.zeros(_PAIR_SLOTS, bool)
        bigrams = {
            piece[i : i + 2] for piece in self.ids for i in range(len(piece) - 1)
        }
        self._inside_a_piece[_hash_pairs(code_points("".join(bigrams)))[::2]] = True

    @property
    def is_merge_model(self) -> bool:
        """Whether the scores are negated BPE merge ranks rather than log-probabilities."""
        return bool(np.all(self.scores == np.round(self.scores)))

    def pre_tokens(self, texts: list[str]) -> PreTokens:
        """Split texts between characters that are never adjacent in a piece, such as at the start of a word."""
        texts = [f" {text}" if text and self.adds_space else text for text in texts]
        codes = code_points("".join(texts))
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        is_boundary = np.ones(len(codes) + 1, bool)
        is_boundary[1:-1] = ~self._inside_a_piece[_hash_pairs(codes)]
        is_boundary[text_offsets] = True
        return PreTokens(codes, np.flatnonzero(is_boundary), text_offsets)


def load_vocabulary(spark: SparkSession, path: str | None = None) -> Vocabulary:
    """Load a model from a local path or any URI that Spark can read.

    Defaults to ``DEFAULT_MODEL`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    if urlsplit(path).scheme:
        return Vocabulary(
            bytes(spark.read.format("binaryFile").load(path).first().content)
        )
    return Vocabulary(Path(path).read_bytes())
