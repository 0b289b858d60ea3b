import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, count_distinct, lit, raise_error
from bidlens.sources import store as store_module
from bidlens.sources.files import Files
from bidlens.sources.store import TableStore
from tests.support import assert_rows_equal, create_df


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"), max_layers=3)


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_df(spark, "key string, value int", pairs)


def test_read_and_merge_raise_on_empty_store(store, rows):
    assert store.head() is None
    with pytest.raises(FileNotFoundError):
        store.read("t")
    with pytest.raises(FileNotFoundError):
        store.merge({"t": rows()}, rows().select("key"))


def test_reader_keeps_snapshot_after_overwrite(spark, store, rows):
    snapshot_df = store.save("t", rows(("a", 1)))
    store.save("t", snapshot_df.withColumn("value", col("value") + 1))
    assert_rows_equal(snapshot_df, [("a", 1)])
    assert_rows_equal(TableStore(spark, store.path).read("t"), [("a", 2)])


def test_failed_write_leaves_tables_unchanged(store, rows):
    store.replace({"one": rows(("a", 1)), "two": rows(("a", 1))}, label="good")
    failing_df = (
        rows(("a", 2))
        .repartition(2)
        .withColumn("value", raise_error("made-up failure").cast("int"))
    )
    with pytest.raises(PySparkException, match="made-up failure"):
        store.replace({"one": rows(("a", 2)), "two": failing_df}, label="bad")
    assert store.has_label("good")
    assert_rows_equal(store.read("one"), [("a", 1)])


def test_merge_inserts_replaces_and_deletes_rows_by_key(store, rows):
    store.save(
        "t",
        rows(
            ("kept", 1), ("kept", 1), ("replaced", 1), ("replaced", 2), ("deleted", 1)
        ),
    )
    keys_df = rows(("replaced", 0), ("deleted", 0), ("new", 0)).select("key")
    store.merge({"t": rows(("replaced", 3), ("replaced", 3), ("new", 4))}, keys_df)
    assert_rows_equal(
        store.read("t"),
        [("kept", 1), ("kept", 1), ("replaced", 3), ("replaced", 3), ("new", 4)],
    )


def test_upserts_are_compacted_without_rewriting_base_layer(spark, store, rows):
    store.save("t", rows(("deleted", 9), (None, 9)))
    (base_dir,) = store.folders("t")
    store.merge({"t": rows()}, rows(("deleted", 0)).select("key"))
    for value in range(4):
        batch = [(None, value), (f"k{value}", value)]
        assert_rows_equal(store.upsert("t", rows(*batch), ["key"]), batch)
    expected = [(None, 3), ("k0", 0), ("k1", 1), ("k2", 2), ("k3", 3)]
    assert_rows_equal(store.read("t"), expected)
    assert store.folders("t")[:-1] == [base_dir]

    store.compact()
    (compacted_dir,) = store.folders("t")
    assert_rows_equal(spark.read.parquet(compacted_dir), expected)
    unused_dirs = store.unused_folders()
    assert len(unused_dirs) == 8 and not any(map(compacted_dir.startswith, unused_dirs))


def test_append_once_is_idempotent(spark, store, rows):
    for batch_id in (0, 0, 1, 2, 3, 3):
        store.append_once("t", rows(("a", batch_id)), f"batch {batch_id}")
    assert_rows_equal(
        spark.read.parquet(*store.folders("t")),
        [("a", batch_id) for batch_id in range(4)],
    )


def test_large_table_is_range_partitioned_by_sort_key(
    spark, as_if_large, monkeypatch, tmp_path
):
    monkeypatch.setattr(store_module, "CLUSTER_FROM_BYTES", 0)
    unsorted_df = spark.range(6000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 100) AS key", "id"
    )
    stored_df = TableStore(spark, str(tmp_path), sort_by=["key"]).save("t", unsorted_df)
    files_per_key = dict(
        stored_df.groupBy("key").agg(count_distinct("_metadata.file_path")).collect()
    )
    assert files_per_key.pop(0) >= 3 and max(files_per_key.values()) <= 2


def test_upsert_rejects_mismatched_schema_table_or_key(store, rows):
    store.save("t", rows(("a", 1)))
    store.upsert("t", rows(("a", 2)), ["key"])
    with pytest.raises(ValueError, match="differs from the stored table in value"):
        store.upsert("t", rows(("a", 1)).withColumn("value", lit("text")), ["key"])
    with pytest.raises(ValueError, match="exactly the tables"):
        store.upsert("other", rows(), ["key"])
    with pytest.raises(ValueError, match="another key"):
        store.upsert("t", rows(), ["value"])


def test_commit_does_not_overwrite_existing_commit(spark, tmp_path):
    files = Files(spark, str(tmp_path))
    path = str(tmp_path / "commit.json")
    files.publish_text(path, "first é")
    with pytest.raises(FileExistsError):
        files.publish_text(path, "second")
    assert files.read_text(path) == "first é"
    assert files.names(str(tmp_path)) == ["commit.json"]
