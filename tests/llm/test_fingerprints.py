import math
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col

from bidlens.llm.fingerprints import (
    IMatch,
    SubsetConfig,
    build_idf_lexicon,
    format_fingerprint,
)
from bidlens.llm.queries import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_physical_plan,
    shingles,
    with_extra_columns,
)
from tests.support import assert_rows_equal, create_df

TERMS = [f"term{index}" for index in range(3000)]


@pytest.fixture(scope="module")
def lexicon(spark):
    """Build a lexicon from 60 documents: each of TERMS appears in two, "the" in all, and each "typo" in one."""
    texts = [
        " ".join(["the", f"typo{index}", *TERMS[index % 30 :: 30]])
        for index in range(60)
    ]
    return build_idf_lexicon(create_documents_df(spark, enumerate(texts)))


@pytest.fixture(scope="module")
def matcher(lexicon):
    return IMatch(lexicon)


def test_lexicon_filters_terms_by_corpus_idf_range(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    texts = [row.text for row in docs.collect()]
    doc_frequencies = Counter(term for text in texts for term in set(shingles(text, 1)))
    expected = [
        (idf,)
        for count in doc_frequencies.values()
        if 1.5 <= (idf := math.log(len(texts) / count)) <= 4
    ]
    assert_rows_equal(build_idf_lexicon(docs, 1.5, 4.0).select("idf"), expected)


def test_fingerprint_depends_only_on_set_of_lexicon_terms(spark, matcher):
    words = TERMS[:60]
    texts = [
        words,
        ["The", "typo3", "unseen", *reversed(words), words[0].upper()],
        [*words, TERMS[99]],
        TERMS[60:120],
    ]
    signatures_df = matcher.fingerprint(
        create_documents_df(spark, enumerate(map(" ".join, texts)))
    )
    assert "Exchange" not in get_physical_plan(signatures_df)
    original, noisy, extended, unrelated = (
        row.signatures for row in signatures_df.collect()
    )
    assert original == noisy
    assert (
        original[0] != extended[0]
        and sum(a != b for a, b in zip(original, extended)) <= 1 + SubsetConfig().draws
    )
    assert not any(a == b for a, b in zip(original, unrelated) if a is not None)


@pytest.mark.parametrize("shared", [0, 50, 80])
def test_signature_similarity_estimates_jaccard_index(spark, matcher, shared):
    offsets = range(0, 2800, 40)
    pairs = [
        (
            " ".join(TERMS[i : i + 100]),
            " ".join(TERMS[i + 100 - shared : i + 200 - shared]),
        )
        for i in offsets
    ]
    signatures_df = matcher.fingerprint(
        matcher.fingerprint(create_df(spark, "a string, b string", pairs), "a", "a"),
        "b",
        "b",
    )
    mean_similarity = signatures_df.agg(
        avg(matcher.likeness(col("a"), col("b")))
    ).first()[0]
    assert mean_similarity == pytest.approx(shared / (200 - shared), abs=0.07)


def test_handles_edge_case_rows_with_and_without_broadcast(spark, lexicon, matcher):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "the cat"),
        (None, "the cat"),
        (20, "the dog"),
        (21, " ".join(TERMS * 40)),
    ]
    docs = with_extra_columns(
        create_documents_df(spark, rows), "term", "digest", "signatures"
    )
    broadcast_result = matcher.fingerprint(docs)
    assert_rows_equal(
        IMatch(lexicon, max_broadcast_terms=10).fingerprint(docs), broadcast_result
    )

    fingerprints = dict(
        broadcast_result.where("term = 'term'")
        .select("text", format_fingerprint(col("signatures")))
        .collect()
    )
    assert fingerprints[None] == fingerprints[""] == fingerprints["!!!"] == "-" * 80
    assert (
        len(
            {
                fingerprints[""],
                fingerprints["a"],
                fingerprints["the cat"],
                fingerprints["the dog"],
            }
        )
        == 4
    )


def test_handles_empty_table(spark):
    docs = create_documents_df(spark, [])
    assert IMatch(build_idf_lexicon(docs)).fingerprint(docs).collect() == []
