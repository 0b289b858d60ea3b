import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from bidlens.llm import near_duplicates
from bidlens.llm.bag_minhash import signatures, pairwise_weighted_jaccard
from bidlens.llm.near_duplicates import (
    Resemblance,
    drop_near_duplicates,
    duplicate_classes,
)
from bidlens.llm.queries import near_duplicate_classes, read_table
from bidlens.llm.shingles import shingle_bags
from tests.llm.support import (
    create_documents_df,
    generate_text,
    generate_words,
    shingles,
    with_extra_columns,
)
from tests.support import assert_rows_equal


def cluster_brute_force(rows):
    bags = {doc_id: Counter(shingles(text)) for doc_id, text in rows}
    clusters = {doc_id: {doc_id} for doc_id in bags}
    for a, b in combinations(bags, 2):
        if clusters[a] is not clusters[b] and not bags[a].keys().isdisjoint(bags[b]):
            if (bags[a] & bags[b]).total() / (bags[a] | bags[b]).total() >= 0.8:
                merged = clusters[a] | clusters[b]
                clusters.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, min(members), len(members)) for doc_id, members in clusters.items()
    ]


def replace_random_words(words, num_edits, rng):
    edit_positions = dict.fromkeys(rng.sample(range(len(words)), num_edits))
    return [
        f"edit{rng.random()}".replace(".", "") if i in edit_positions else word
        for i, word in enumerate(words)
    ]


@pytest.mark.parametrize(
    ("first", "second", "similarity"),
    [
        ({"a": 1, "b": 1, "c": 1}, {"a": 1, "b": 1, "d": 1}, 2 / 4),
        ({"a": 5}, {"a": 7}, 5 / 7),
        ({"a": 100, "b": 3, "c": 1}, {"a": 37, "b": 6, "d": 20}, 40 / 127),
        ({"a": 4, "b": 9}, {"a": 4, "b": 9}, 1.0),
    ],
)
def test_signatures_estimate_weighted_jaccard_without_bias(first, second, similarity):
    bags = shingle_bags(
        [" ".join(Counter(bag).elements()) for bag in (first, second)], 1
    )
    minhashes = signatures(bags, 20_000)
    assert pairwise_weighted_jaccard(bags)[0, 1] == pytest.approx(similarity)
    assert np.mean(minhashes[0] == minhashes[1]) == pytest.approx(similarity, abs=0.012)


def test_signature_is_independent_of_batch():
    texts = ["", "one", generate_text(1, 5000), "again " * 77]
    batch_signatures = signatures(shingle_bags(texts, 5), 64)
    assert all(
        (signatures(shingle_bags([text], 5), 64) == row).all()
        for text, row in zip(texts, batch_signatures)
    )


def test_finds_duplicate_pairs_across_blocks(spark):
    rng = random.Random(1)
    base_words = generate_words(0, 150)
    texts = [
        replace_random_words(base_words, rng.randint(0, 5), rng) for _ in range(120)
    ]
    for _ in range(30):
        texts.append(replace_random_words(texts[-1], 2, rng))
    texts += [replace_random_words(text, 1, rng) for text in rng.sample(texts, 40)]
    rows = list(zip(rng.sample(range(1000), len(texts)), map(" ".join, texts)))
    assert_rows_equal(
        duplicate_classes(
            create_documents_df(spark, rows), Resemblance(block_shingles=1500)
        ),
        cluster_brute_force(rows),
    )


@pytest.fixture
def seats(monkeypatch):
    """Record the number of texts in each tile verified during a test."""
    tile_sizes = []
    original_verify = near_duplicates._verify

    def verify_spy(tiled_df, *args):
        tile_sizes.extend(
            row["count"] for row in tiled_df.groupBy("tile").count().collect()
        )
        return original_verify(tiled_df, *args)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    return tile_sizes


def generate_two_similar_clusters(cluster_size):
    """Generate near-duplicates of two texts with similarity of about 0.75, plus a few below-threshold variants of each."""
    rng = random.Random(1)
    base_words = generate_words(0, 100)
    versions = [base_words, generate_words(1, 13) + base_words[13:]]
    texts = [[*versions[i % 2], f"ending{i}"] for i in range(2 * cluster_size)]
    texts += [replace_random_words(versions[i % 2], 6, rng) for i in range(10)]
    return list(enumerate(map(" ".join, texts)))


def test_verification_is_linear_for_large_clusters_just_below_threshold(spark, seats):
    rows = generate_two_similar_clusters(2000)
    clusters_df = duplicate_classes(
        create_documents_df(spark, rows), Resemblance(block_shingles=5000)
    )
    assert dict(
        clusters_df.where("class_size > 1").groupBy("class_id").count().collect()
    ) == {0: 2000, 1: 2000}
    assert sum(seats) < 3 * len(rows) and max(seats) < 150


def test_single_duplicate_pair_merges_two_large_clusters(spark):
    rows = generate_two_similar_clusters(100)
    # A shared suffix raises this pair's similarity above the threshold while each text still matches its own cluster.
    suffix = generate_text(2, 22)
    rows += [
        (1000 + doc_id, f"{text} {suffix}".replace("ending1", "ending0"))
        for doc_id, text in rows[:2]
    ]
    expected = cluster_brute_force(rows)
    assert (1, 0, 202) in expected
    assert_rows_equal(
        duplicate_classes(
            create_documents_df(spark, rows), Resemblance(block_shingles=800)
        ),
        expected,
    )


def test_verification_is_linear_for_large_cluster_with_false_positives(spark, seats):
    rng = random.Random(1)
    base_words = generate_words(0, 100)
    rows = [
        (doc_id, " ".join([*base_words, f"ending{doc_id % 2000}"]))
        for doc_id in range(3000)
    ]
    # These form candidate pairs with all other texts but fall below the similarity threshold.
    rows += [
        (doc_id, " ".join(replace_random_words(base_words, 6, rng)))
        for doc_id in range(3000, 5000)
    ]
    clusters_df = duplicate_classes(
        create_documents_df(spark, rows), Resemblance(block_shingles=10_000)
    )
    assert dict(clusters_df.groupBy("class_size").count().collect()) == {
        3000: 3000,
        1: 2000,
    }
    assert sum(seats) < 2 * len(rows) and max(seats) < 250


def test_query_matches_brute_force(spark, small_dir):
    rows = read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    assert_rows_equal(
        near_duplicate_classes(spark, small_dir), cluster_brute_force(rows)
    )


def test_edge_case_rows(spark):
    words = generate_words(1, 14)
    long_text = generate_text(2, 100_000)
    # Each inner list is an expected cluster. Deduplication should keep its first row.
    clusters = [
        [(1, None), (2, ""), (None, "")],
        [(3, "!!!")],
        [(4, "???")],
        [(5, "Two words"), (5, "Two words"), (6, "two, WORDS!")],
        [(5, "another text under the same id")],
        [(None, "no id"), (None, "no id")],
        [(7, " ".join(words)), (8, " ".join(words[:12]))],
        [(9, " ".join(words[:10]))],
        [(10, "la " * 100)],
        [(11, "la " * 50)],
        [(12, long_text), (13, f"{long_text} and more")],
    ]
    docs_df = with_extra_columns(
        create_documents_df(spark, [row for cluster in clusters for row in cluster]),
        "text_id",
        "size",
        "count",
    )
    expected = [
        (doc_id, cluster[0][0], len(cluster))
        for cluster in clusters
        for doc_id, _ in cluster
    ]
    assert_rows_equal(duplicate_classes(docs_df), expected)
    assert_rows_equal(
        drop_near_duplicates(docs_df),
        [(*cluster[0], *docs_df.columns[2:]) for cluster in clusters],
    )


def test_empty_table(spark):
    assert duplicate_classes(create_documents_df(spark, [])).collect() == []
