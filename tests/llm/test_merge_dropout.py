import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bidlens.llm.arrays import mix64_scalar
from bidlens.llm.merge_dropout import (
    MergeEncoder,
    PieceDecoder,
    decode_pieces,
    encode_pieces,
)
from bidlens.llm.queries import read_table, sampled_pieces
from bidlens.llm.vocabulary import load_vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_physical_plan,
    with_extra_columns,
)
from tests.support import create_df

SENTENCE = "Unbelievably, the internationalisation of tokenizers continues throughout the afternoon."
LONG_PRE_TOKENS = ["then" * 40, " " * 150 + "x", "=" * 99, "a" * 64, "a" * 65]


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return MergeEncoder(vocabulary)


@pytest.fixture(scope="module")
def decoder(vocabulary):
    return PieceDecoder(vocabulary)


def encode_brute_force(vocabulary, text, rng_key, dropout):
    """Encode with BPE dropout by scanning the whole text for the highest-scoring pair at every step."""
    symbols = [(offset, character) for offset, character in enumerate(" " + text)]
    dropped_merges = set()
    while True:
        candidates = [
            (
                -vocabulary.scores[vocabulary.ids[left + right]],
                offset,
                index,
                left,
                right,
            )
            for index, ((offset, left), (_, right)) in enumerate(
                zip(symbols, symbols[1:])
            )
            if left + right in vocabulary.ids
            and (offset, left, right) not in dropped_merges
        ]
        if not candidates:
            return [vocabulary.ids[symbol] for _, symbol in symbols]
        _, offset, index, left, right = min(candidates)
        if (
            mix64_scalar(rng_key + (offset << 24) + vocabulary.ids[left + right])
            / 2**64
            < dropout
        ):
            dropped_merges.add((offset, left, right))
        else:
            symbols[index : index + 2] = [(offset, left + right)]


@pytest.mark.parametrize("dropout", [0.0, 0.1, 0.5, 1.0])
def test_vectorized_and_heap_encoding_match_brute_force(vocabulary, encoder, dropout):
    texts = [SENTENCE, SENTENCE, *LONG_PRE_TOKENS]
    rng_keys = [mix64_scalar(index) for index in range(len(texts))]
    expected = [
        encode_brute_force(vocabulary, text, rng_key, dropout)
        for text, rng_key in zip(texts, rng_keys)
    ]
    assert (
        encoder.encode(texts, np.array(rng_keys, np.uint64), dropout).to_pylist()
        == expected
    )


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(st.text(max_size=80), max_size=5), st.sampled_from([0.0, 0.3, 1.0]))
def test_arbitrary_text_round_trips(encoder, decoder, texts, dropout):
    assert (
        decoder.decode(
            encoder.encode(texts, np.arange(len(texts), dtype=np.uint64), dropout)
        )
        == texts
    )


def test_ids_match_sentencepiece_without_dropout(
    spark, small_dir, vocabulary, sentencepiece
):
    edge_cases = [
        text for text in EDGE_CASE_TEXTS + LONG_PRE_TOKENS if "▁" not in (text or "")
    ] + ["é 梦 🙂 ｆ \x00"]
    docs = (
        read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .union(create_documents_df(spark, enumerate(edge_cases)))
    )
    for row in encode_pieces(docs, vocabulary, dropout=0).collect():
        assert row.piece_ids == sentencepiece.encode(row.text or "")


def test_segmentation_depends_on_seed_and_id_but_not_partitioning(spark, vocabulary):
    docs = create_documents_df(
        spark, [(doc_id, SENTENCE * 3) for doc_id in (1, 1, 2, 3, None)]
    )

    def collect_segmentations(df, seed):
        return {
            (row.doc_id, tuple(row.piece_ids))
            for row in encode_pieces(df, vocabulary, seed=seed).collect()
        }

    baseline = collect_segmentations(docs.coalesce(1), 0)
    assert len(baseline) == len({ids for _, ids in baseline}) == 4
    assert baseline == collect_segmentations(docs.repartition(3), 0)
    assert not baseline & collect_segmentations(docs, 1)


def test_edge_case_rows_round_trip(spark, vocabulary):
    texts = [*EDGE_CASE_TEXTS, SENTENCE * 10_000, "ab" * 20_000]
    docs = with_extra_columns(
        create_documents_df(spark, enumerate(texts)), "piece_ids", "LOSSLESS", "key"
    )
    encoded_df = encode_pieces(docs, vocabulary, verify=True)
    assert "Exchange" not in get_physical_plan(encoded_df)
    rows = decode_pieces(encoded_df.drop("text"), vocabulary).collect()
    assert [row.text for row in rows] == [text or "" for text in texts]
    assert (
        all(row.lossless and row.key == "key" for row in rows)
        and rows[0].piece_ids == []
    )


def test_decodes_null_special_and_invalid_ids(spark, vocabulary):
    word_id = vocabulary.ids[" the"]
    pieces_df = create_df(
        spark,
        "piece_ids array<long>",
        [(None,), ([1, word_id, 2],), ([word_id, None, -1, 2**40],), ([258],)],
    )
    assert [row.text for row in decode_pieces(pieces_df, vocabulary).collect()] == [
        "",
        "the",
        "the���",
        "�",
    ]


def test_handles_empty_table_and_model_uri(spark, model_path):
    vocabulary = load_vocabulary(spark, f"file://{model_path}")
    assert decode_pieces(
        encode_pieces(create_documents_df(spark, []), vocabulary), vocabulary
    ).isEmpty()


def test_query_encodes_every_document_losslessly(spark, small_dir):
    rows = sampled_pieces(spark, small_dir).collect()
    assert len(rows) == read_table(spark, small_dir, "documents").count()
    assert all(row.lossless and row.n_pieces == len(row.piece_ids) for row in rows)
