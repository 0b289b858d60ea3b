import random

import pytest

from bidlens.llm.line_dedup import LongRun, drop_repeated_runs, winnow
from bidlens.llm.queries import deduplicated_lines, read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    get_physical_plan,
    with_extra_columns,
)
from tests.support import assert_rows_equal


def dedup_lines_brute_force(rows, threshold):
    """Deduplicate lines by checking every run that meets the threshold against all previously seen runs."""
    seen_runs, results = set(), []
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        non_blank_lines, removed_indices = [
            (i, line.strip()) for i, line in enumerate(lines) if line.strip()
        ], set()
        for start in range(len(non_blank_lines)):
            for end in range(start, len(non_blank_lines)):
                line_indices, run = zip(*non_blank_lines[start : end + 1])
                if run in seen_runs and (
                    len(run) >= threshold.lines
                    or sum(map(len, run)) >= threshold.characters
                ):
                    removed_indices.update(line_indices)
                seen_runs.add(run)
        remaining_lines = (
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results.append((doc_id, "\n".join(remaining_lines), len(removed_indices)))
    return results


@pytest.mark.parametrize("long_run", [LongRun(), LongRun(5, 12), LongRun(1, 1)])
def test_fingerprints_detect_all_duplicate_runs(spark, without_broadcasts, long_run):
    rng = random.Random(1)
    line_pool = [
        "",
        " a",
        "a",
        "a",
        "a",
        "b",
        "cc",
        "dddddd",
        "eeeeeee",
        *"fghijkl",
        "m" * 150,
        "n" * 60,
        "o" * 250,
    ]
    rows = [
        (doc_id, "\n".join(rng.choices(line_pool, k=rng.randint(1, 14))))
        for doc_id in range(150)
    ]
    assert_rows_equal(
        drop_repeated_runs(create_documents_df(spark, rows), long_run),
        dedup_lines_brute_force(rows, long_run),
    )


def test_query_matches_brute_force_without_python_udfs(spark, small_dir, stored_plans):
    rows = read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    result = deduplicated_lines(spark, small_dir)
    assert_rows_equal(result, dedup_lines_brute_force(rows, LongRun()))
    assert not any(
        "Python" in plan or "Arrow" in plan
        for plan in [*stored_plans, get_physical_plan(result)]
    )


def test_winnowing_selects_expected_fraction_of_lines(spark):
    docs = create_documents_df(
        spark, [(1, "\n".join(f"line {number}" for number in range(3000)))]
    )
    assert winnow(docs, LongRun(9, 1000)).count() == pytest.approx(
        3000 * 2 / 10, rel=0.1
    )


def test_handles_edge_case_rows(spark):
    long_line = generate_text(1, 51)
    cases = [
        *[(100 + i, text, text, 0) for i, text in enumerate(EDGE_CASE_TEXTS)],
        *[(1, "a\nb\nc", "a\nb\nc", 0)] * 2,
        (2, "x\n a\r\n\nb\nc\t\ny", "x\n\ny", 3),
        (3, "a\nb\nz", "a\nb\nz", 0),
        (None, "a\nb\nc", "", 3),
        (4, f"first\n{long_line}", f"first\n{long_line}", 0),
        (5, f"{long_line}\nsecond", "second", 1),
        (6, "\n".join(["same"] * 20_000), "same", 19_999),
    ]
    docs = with_extra_columns(
        create_documents_df(spark, [case[:2] for case in cases]),
        "lines",
        "text_hash",
        "n_lines_removed",
    )
    result = drop_repeated_runs(docs).where(
        "lines = 'lines' AND text_hash = 'text_hash'"
    )
    assert_rows_equal(
        result.select("doc_id", "text", "n_lines_removed"),
        [(case[0], *case[2:]) for case in cases],
    )


def test_keeps_run_once_when_texts_share_doc_id(spark):
    result = drop_repeated_runs(
        create_documents_df(spark, [(1, "a\nb\nc\nx"), (1, "y\na\nb\nc")])
    )
    assert sorted(row.n_lines_removed for row in result.collect()) == [0, 3]


def test_handles_empty_table(spark):
    assert drop_repeated_runs(create_documents_df(spark, [])).collect() == []
