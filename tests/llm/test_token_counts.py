import pytest

from bidlens.llm.queries import read_table, token_counts
from bidlens.llm.token_counts import (
    SCORE_SCALE,
    UNKNOWN_PENALTY,
    count_tokens,
    piece_scores,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_physical_plan,
    with_extra_columns,
)
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def by_brute_force(vocabulary):
    """Return a reference token counter that runs Viterbi over the full text, without pre-tokenization or a trie."""
    scores = piece_scores(vocabulary)
    max_piece_length = max(map(len, scores))
    unknown_score = min(scores.values()) - UNKNOWN_PENALTY * SCORE_SCALE

    def count_and_score(text):
        text, best = f" {text}" if text else "", [(0, 0)]
        for end in range(1, len(text) + 1):
            starts = (
                start
                for start in range(max(end - max_piece_length, 0), end)
                if text[start:end] in scores
            )
            candidates = [
                (best[start][0] + scores[text[start:end]], best[start][1] + 1)
                for start in starts
            ]
            if text[end - 1] not in scores:
                candidates.append(
                    (
                        best[-1][0] + unknown_score,
                        best[-1][1] + len(text[end - 1].encode()),
                    )
                )
            best.append(max(candidates, key=lambda candidate: candidate[0]))
        return best[-1][1], best[-1][0] / SCORE_SCALE

    return count_and_score


def test_query_matches_brute_force_and_approximates_bpe_count(
    spark, small_dir, by_brute_force, sentencepiece
):
    docs = read_table(spark, small_dir, "documents").collect()
    results = token_counts(spark, small_dir).collect()
    assert_rows_equal(
        results, [(row.doc_id, *by_brute_force(row.text)) for row in docs]
    )
    bpe_token_count = sum(len(sentencepiece.encode(row.text)) for row in docs)
    assert sum(row.n_tokens for row in results) == pytest.approx(
        bpe_token_count, rel=0.05
    )


@pytest.mark.parametrize("trie_bytes", [1, 2**20])
def test_edge_case_rows_match_brute_force_for_any_trie_size(
    spark, vocabulary, by_brute_force, trie_bytes
):
    texts = [*EDGE_CASE_TEXTS, "the then there thereafter the"]
    texts += ["a" * 100_000, "then" * 31, "then" * 99, " " * 100, "word " * 20_000]
    rows = [*enumerate(texts), (None, "again"), (None, "again")]
    counts_df = count_tokens(
        with_extra_columns(create_documents_df(spark, rows), "n_tokens", "node"),
        vocabulary,
        trie_bytes,
    )
    assert "Exchange" not in get_physical_plan(counts_df)
    expected = [(doc_id, "node", *by_brute_force(text)) for doc_id, text in rows]
    assert_rows_equal(
        counts_df.select("doc_id", "node", "n_tokens", "log_probability"), expected
    )


def test_empty_table(spark, vocabulary):
    assert (
        count_tokens(create_documents_df(spark, []), vocabulary)
        .select("n_tokens")
        .collect()
        == []
    )
