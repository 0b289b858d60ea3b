import random

import pytest

from bidlens.llm.decontamination import drop_contaminated, find_contamination
from bidlens.llm.queries import benchmark_leaks, read_table
from bidlens.llm.statements import BENCHMARK_LEAKS_SQL
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    generate_words,
    get_physical_plan,
    shingles,
    run_duckdb_query,
    with_extra_columns,
)
from tests.support import assert_rows_equal, create_df


def items(spark, rows):
    return create_df(spark, "item_id long, text string", rows)


@pytest.mark.parametrize("threshold", [0.8, 0.3])
def test_finds_all_contaminated_pairs_across_text_lengths(
    spark, without_broadcasts, threshold
):
    rng = random.Random(1)
    shared_prefix = generate_words(0, 6)
    benchmark = [
        shared_prefix + generate_words(size, size)
        for size in (1, 2, 3, 8, 14, 15, 30, 31, 62, 100, 400)
    ]
    texts = []
    for index in range(120):
        words = [
            word if rng.random() > index / 1500 else "other"
            for word in rng.choice(benchmark)
        ]
        texts.append(
            " ".join(generate_words(1000 + index, rng.choice([0, 10, 3000])) + words)
        )

    expected = []
    for doc_id, doc_shingles in enumerate(set(shingles(text)) for text in texts):
        for item_id, item_shingles in enumerate(
            set(shingles(" ".join(words))) for words in benchmark
        ):
            if len(item_shingles & doc_shingles) / len(item_shingles) >= threshold:
                expected.append(
                    (
                        doc_id,
                        item_id,
                        len(item_shingles & doc_shingles),
                        len(item_shingles),
                    )
                )
    tables = create_documents_df(spark, enumerate(texts)), items(
        spark, enumerate(map(" ".join, benchmark))
    )
    assert_rows_equal(
        find_contamination(*tables, threshold).drop("containment"), expected
    )


def test_query_matches_reference_sql_without_python_udfs(
    spark, medium_dir, stored_plans
):
    tables = {
        name: read_table(spark, medium_dir, name) for name in ("documents", "benchmark")
    }
    result = benchmark_leaks(spark, medium_dir)
    expected = run_duckdb_query(BENCHMARK_LEAKS_SQL, **tables)
    assert expected
    assert_rows_equal(result, expected)
    assert not any(
        "Python" in plan or "Arrow" in plan
        for plan in [*stored_plans, get_physical_plan(result)]
    )


def test_handles_edge_case_rows(spark):
    words = generate_words(1, 14)
    item_text = " ".join(words)
    at_threshold = " ".join(words[:12])
    below_threshold = " ".join(words[:11])
    benchmark = with_extra_columns(
        items(
            spark,
            [(1, item_text), (1, item_text), (None, "Qux quux"), (3, None), (4, "?!")],
        ),
        "size",
    )
    contaminated_rows = [
        (1, ",\n".join(words).upper()),
        (2, at_threshold),
        (2, at_threshold),
        (None, "a qux, quux b"),
    ]
    contaminated_rows.append((3, f"{generate_text(2, 100_000)} {item_text}"))
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS, 10),
        (2, below_threshold),
        (None, "quux qux"),
        (None, "quux qux"),
    ]
    docs = with_extra_columns(
        create_documents_df(spark, contaminated_rows + clean_rows),
        "item",
        "shingle",
        "text_hash",
    )

    expected = [
        (1, 1, 10, 10, 1.0),
        (2, 1, 8, 10, 0.8),
        (None, None, 1, 1, 1.0),
        (3, 1, 10, 10, 1.0),
    ]
    assert_rows_equal(find_contamination(docs, benchmark), expected)
    assert_rows_equal(
        drop_contaminated(docs, benchmark),
        [(*row, *docs.columns[2:]) for row in clean_rows],
    )


def test_handles_empty_tables(spark):
    assert (
        find_contamination(
            create_documents_df(spark, []), items(spark, [(1, "a b c d e")])
        ).collect()
        == []
    )
    assert_rows_equal(
        drop_contaminated(
            create_documents_df(spark, [(1, "a b c d e")]), items(spark, [])
        ),
        [(1, "a b c d e")],
    )
