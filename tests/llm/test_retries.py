"""Test that results are unchanged when a task fails midway and is retried, e.g. after executor loss."""

import pytest
from pyspark import TaskContext

from bidlens.llm.line_dedup import drop_repeated_runs
from bidlens.llm.merge_dropout import encode_pieces
from bidlens.llm.near_duplicates import duplicate_classes
from bidlens.llm.queries import read_table
from bidlens.llm.warc import WebArchive
from bidlens.session import temporary_settings
from tests.support import assert_rows_equal


@pytest.fixture(autouse=True)
def small_batches(spark):
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "8"}
    ):
        yield


def fail_first_task_attempt(df):
    """Pass rows through unchanged, failing each task's first attempt after it has emitted three batches."""

    def inject_failure(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 3 and TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("this failure is made up for the test")
            yield batch

    assert df.count() > 3 * 8 * df.rdd.getNumPartitions()
    return df.mapInArrow(inject_failure, df.schema)


@pytest.mark.parametrize("operator", [drop_repeated_runs, duplicate_classes])
def test_deduplication_is_deterministic_on_retry(spark, small_dir, operator):
    docs_df = read_table(spark, small_dir, "documents")
    assert_rows_equal(operator(fail_first_task_attempt(docs_df)), operator(docs_df))


def test_merge_dropout_is_deterministic_on_retry(spark, small_dir, vocabulary):
    docs_df = read_table(spark, small_dir, "documents")
    assert_rows_equal(
        encode_pieces(fail_first_task_attempt(docs_df), vocabulary),
        encode_pieces(docs_df, vocabulary),
    )


def test_archive_contains_each_page_exactly_once_after_retry(
    spark, small_dir, tmp_path
):
    pages_df = read_table(spark, small_dir, "pages")
    archive = WebArchive(spark, f"{tmp_path}/archive")
    archive.write(fail_first_task_attempt(pages_df))
    assert_rows_equal(
        archive.read_pages(archive.index()), pages_df.fillna({"html": ""})
    )
