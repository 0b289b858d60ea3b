import io
import zipfile

from pyspark.sql.functions import array_repeat, array_size, col, lit

from bidlens.llm import shipping, tables
from bidlens.llm.tables import join_findings, stored, clean_text
from tests.llm.support import get_physical_plan
from tests.support import assert_rows_equal


def test_findings_with_large_uncompressed_size_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", 100_000)
    for length, join_strategy in ((1, "BroadcastHashJoin"), (5000, "SortMergeJoin")):
        findings_df = stored(
            spark.range(100).withColumn("lines", array_repeat(lit(7), length)),
            "findings",
        )
        joined_df, finding_cols = join_findings(
            spark.range(99, 101), findings_df, {"id": col("id")}
        )
        assert join_strategy in get_physical_plan(joined_df)
        assert_rows_equal(
            joined_df.select("id", array_size(finding_cols["lines"])),
            [(99, length), (100, None)],
        )


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # The input is deliberately malformed.
    assert_rows_equal(
        spark.sql("SELECT string(X'61FF62') AS text").select(clean_text()),
        [("a\ufffdb",)],
    )


def test_library_zip_includes_whole_package():
    names = zipfile.ZipFile(io.BytesIO(shipping._zip_library())).namelist()
    assert {
        "bidlens/__init__.py",
        "bidlens/llm/warc.py",
        "bidlens/scaling/joins.py",
    } <= set(names)
