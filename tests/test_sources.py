import csv
import math
import random
from datetime import date, datetime
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import spark_partition_id
from bidlens.plans.features import MASTER
from bidlens.queries.extract import prepare_bid_headers, prepare_service_lines
from bidlens.queries.features import master_table, master_table_with_zones
from bidlens.queries.incentives import publish_incentives
from bidlens.session import temporary_settings
from bidlens.sources import csv_files
from bidlens.sources.csv_records import read_csv_records
from bidlens.sources.schemas import BID, GROUP, SCHEMAS, SchemaError
from bidlens.sources.scratch import new_scratch_path
from bidlens.sources.tables import MAX_PUSHED_BIDS, read_parquet_tables
from tests.support import (
    make_response,
    assert_rows_equal,
    create_bid_tables,
    get_final_plan,
    create_df,
    table,
)


def write_csv(path, *rows):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n").writerows(rows)
    return str(path)


def test_missing_table_or_column_fails_fast(spark, tmp_path):
    source_dir = tmp_path / "with space"
    table(spark, "shippers", [("B1", "A", 1, 1)]).drop("reg_nr").write.parquet(
        str(source_dir / "shippers.parquet")
    )
    source = read_parquet_tables(spark, str(source_dir))
    with pytest.raises(SchemaError, match="reg_nr"):
        source["shippers"]
    with pytest.raises(AnalysisException, match="bids.parquet"):
        source["bids"]


def link_source_tables(data_dir, target_dir, excluded_table):
    """Symlink every source table except `excluded_table` into `target_dir` and return its path."""
    for name in set(SCHEMAS) - {excluded_table}:
        (target_dir / f"{name}.parquet").symlink_to(f"{data_dir}/{name}.parquet")
    return str(target_dir)


@pytest.mark.parametrize("broken", [0, 1, 2])
def test_column_missing_from_any_part_file_raises(
    spark, tables, small_dir, tmp_path, broken
):
    table_dir = tmp_path / "zone_weights.parquet"
    arrow_table = tables.zone_weights.toArrow()
    table_dir.mkdir()
    for part in range(3):
        pq.write_table(
            arrow_table.drop_columns(["pkgbol"] * (part == broken)),
            table_dir / f"part-{part}.parquet",
        )
    with pytest.raises(
        SchemaError, match=f"part-{broken}.parquet lacks the columns pkgbol"
    ):
        master_table_with_zones(
            spark, link_source_tables(small_dir, tmp_path, "zone_weights")
        )


@pytest.mark.parametrize("missing", ["response_id", "svc_grp_nr", "scored_at"])
def test_missing_column_check_covers_each_type_and_accepts_extreme_values(
    spark, tmp_path, missing
):
    df = table(
        spark,
        "model_responses",
        [make_response(2**63 - 1, 1.7e308, group="\U0010ffff"), make_response(1, 0.5)],
    )
    df.write.parquet(f"{tmp_path}/model_responses.parquet")
    assert_rows_equal(read_parquet_tables(spark, str(tmp_path)).model_responses, df)
    df.where("response_id = 1").drop(missing).write.parquet(
        f"{tmp_path}/model_responses.parquet", mode="append"
    )
    with pytest.raises(SchemaError, match=missing):
        read_parquet_tables(spark, str(tmp_path))["model_responses"]


def test_reads_partitioned_table(spark, tmp_path):
    df = table(spark, "shippers", [("B1", "A", 1, 10), ("B2", "B", 2, 20)])
    df.write.partitionBy("reg_nr").parquet(str(tmp_path / "shippers.parquet"))
    assert_rows_equal(read_parquet_tables(spark, str(tmp_path)).shippers, df)


def test_for_bids_accepts_string_iterable_or_dataframe(spark):
    source = create_bid_tables(
        spark,
        ceiling_services=[("B1", "1"), ("B1", "1"), ("B2", "1")],
        service_products=[("1DA", "S", "N", "F")],
    )
    long_list = ["B1", *map(str, range(MAX_PUSHED_BIDS))]
    for bids in (
        "B1",
        iter(["B1", "B1"]),
        long_list,
        create_df(spark, f"{BID} string", [("B1",), ("B1",), (None,)]),
    ):
        assert_rows_equal(source.for_bids(bids).ceiling_services, [("B1", "1")] * 2)
    assert source.for_bids([]).ceiling_services.count() == 0
    assert source.for_bids([]).service_products.count() == 1


def test_without_nan_replaces_nan_with_null(spark):
    source = create_bid_tables(
        spark, incentive_cells=[("B1", "1", "P", math.nan, 0.5, None)]
    )
    assert_rows_equal(
        source.without_nan().incentive_cells, [("B1", "1", "P", None, 0.5, None)]
    )


def test_scratch_path_requires_shared_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(
            master="yarn", applicationId="app", getCheckpointDir=lambda: None
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert new_scratch_path(
        make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"}), "x"
    ).startswith("hdfs:///shared/b")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_cluster_session({}), "x")


@pytest.mark.parametrize("split_bytes", ["300", "128m"])
def test_multiline_csv_parsing_is_independent_of_split_size(
    spark, tmp_path, split_bytes
):
    rng = random.Random(1)
    notes = [
        "".join(rng.choices('"",\n\r é\\', k=rng.randint(1, 12))) for _ in range(200)
    ]
    rows = list(
        enumerate([*notes, "a long value\n" * 100, *["plain"] * 100, "id,note"])
    )
    with open(tmp_path / "notes.csv", "w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file).writerows([("id", "note"), *rows])
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        df = read_csv_records(spark, str(tmp_path / "notes.csv"), infer_types=True)
        assert (df.select(spark_partition_id()).distinct().count() > 2) == (
            split_bytes == "300"
        )
    assert_rows_equal(df, rows)


@pytest.mark.parametrize("split_bytes", ["4", "128m"])
def test_reads_whitespace_values_and_mixed_line_endings(spark, tmp_path, split_bytes):
    (tmp_path / "odd.csv").write_bytes(b'name\r\na\n  \nb\r\n \r\n\n""\nname')
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        df = read_csv_records(spark, str(tmp_path / "odd.csv"))
    assert_rows_equal(df, [("a",), ("  ",), ("b",), (" ",), ("",), ("name",)])


def test_infers_types_and_preserves_leading_zeros(spark, tmp_path):
    first_row = (1, 2**40, 1, "true", "2024-01-02", "2024-01-02", "007", "")
    second_row = ("", 1, "1.0E-4", "FALSE", "", "2024-01-02 03:04:05", 7, "")
    path = write_csv(tmp_path / "t.csv", "abcdefgh", first_row, second_row)
    df = read_csv_records(spark, path, infer_types=True)
    assert [
        dtype for _, dtype in df.dtypes
    ] == "int bigint double boolean date timestamp_ntz string string".split()
    assert df.where("a = 1").first() == (
        1,
        2**40,
        1.0,
        True,
        date(2024, 1, 2),
        datetime(2024, 1, 2),
        "007",
        None,
    )


def test_type_inference_scans_all_rows(spark, tmp_path):
    typical_row = (
        1,
        1,
        1,
        2**40,
        "2023-02-28",
        "2023-02-28",
        "2023-02-28",
        "",
        "true",
        1,
    )
    last_row = (
        2**31,
        0.5,
        "007",
        2**63,
        "2023-02-29",
        "2023-01-31",
        "2023-02-28 01:02:03",
        5,
        "yes",
        2**31 - 1,
    )
    path = write_csv(tmp_path / "t.csv", "abcdefghij", *[typical_row] * 5000, last_row)
    df = read_csv_records(spark, path, infer_types=True)
    expected = "bigint double string string string date timestamp_ntz int string int"
    assert [dtype for _, dtype in df.dtypes] == expected.split()
    assert df.dropna().count() == 1


def test_unquoted_records_use_codegen_compatible_split(spark, tmp_path):
    df = read_csv_records(
        spark, write_csv(tmp_path / "t.csv", "abc", (1, "", ""), ("", "x,y", 'z"'))
    )
    assert_rows_equal(df, [("1", None, None), (None, "x,y", 'z"')])
    plan = get_final_plan(df)
    assert "split(" in plan and "lambdafunction" not in plan


@pytest.mark.parametrize("record", [b"x", b"x,y,z", b"x,\xff"])
def test_type_inference_raises_on_malformed_last_record(spark, tmp_path, record):
    # The malformed records are synthetic test data.
    (tmp_path / "t.csv").write_bytes(b"a,b\n" + b"x,y\n" * 5000 + record)
    with pytest.raises(Exception, match="malformed record"):
        read_csv_records(spark, str(tmp_path / "t.csv"), infer_types=True)


@pytest.mark.parametrize("record", ["1", "1,2,3", '1,"open', '1,5" disk\n2,3" disk'])
def test_malformed_record_raises(spark, tmp_path, record):
    # The malformed records are synthetic test data.
    (tmp_path / "t.csv").write_text(f"a,b\n{record}\n")
    with pytest.raises(Exception, match="malformed record"):
        read_csv_records(spark, str(tmp_path / "t.csv")).collect()


def test_csv_tables_with_declared_schemas_preserve_leading_zeros(spark, tmp_path):
    write_csv(
        tmp_path / "ceiling_services.csv",
        (GROUP.upper(), "extra", BID),
        ("007", "x", "B1"),
    )
    source = csv_files.read_csv_tables(spark, str(tmp_path))
    assert_rows_equal(source.ceiling_services, [("B1", "007")])
    with pytest.raises(FileNotFoundError, match="bids"):
        source["bids"]


def test_product_lookup_is_validated_on_read(spark, tmp_path):
    header = ("Product", "SVM_TYP_CD", "MVM_DRC_CD", "SVC_FEA_TYP_CD")
    row = ("1DA", "S", "N", "F")
    assert_rows_equal(
        csv_files.read_product_lookup(
            spark, write_csv(tmp_path / "a.csv", header, row, row)
        ),
        [row],
    )
    with pytest.raises(ValueError, match="more than one product"):
        csv_files.read_product_lookup(
            spark, write_csv(tmp_path / "b.csv", header, row, ("2DA", *row[1:]))
        )
    with pytest.raises(SchemaError, match="product"):
        csv_files.read_product_lookup(
            spark, write_csv(tmp_path / "c.csv", header[1:], row[1:])
        )
    with pytest.raises(AnalysisException):
        csv_files.read_product_lookup(spark, str(tmp_path / "absent.csv"))


def test_queries_read_lookups_from_csv(spark, tables, small_dir, tmp_path):
    products_df = tables.service_products.where("product = 'GND_Com'")
    lookup_path = write_csv(
        tmp_path / "lookup.csv", products_df.columns, *products_df.collect()
    )
    lines_df = prepare_service_lines(spark, small_dir, lookup_csv=lookup_path)
    assert_rows_equal(lines_df.select("product").distinct(), [("GND_Com",), (None,)])
    rollout_path = write_csv(tmp_path / "rollout.csv", ("Digit", "On"), (1, "FALSE"))
    assert_rows_equal(
        publish_incentives(spark, small_dir, rollout_csv=rollout_path),
        tables.incentive_cells,
    )


def test_reads_and_validates_settings_files(spark, tmp_path):
    rollout_path = write_csv(
        tmp_path / "rollout.csv",
        ("Digit", "On"),
        (0, "FALSE"),
        (7, "TRUE"),
        (3, "true"),
    )
    assert csv_files.read_rollout_digits(spark, rollout_path) == (3, 7)
    breaks_path = write_csv(
        tmp_path / "breaks.csv",
        ("Type", "Breaks", "Incentive"),
        ("RES", 0.1, 0),
        ("RES", 0.3, 0.2),
    )
    assert csv_files.read_surcharge_breaks(spark, breaks_path) == {
        "RES": {0.1: 0.0, 0.3: 0.2}
    }
    types_path = write_csv(
        tmp_path / "types.csv", ("Feature", "Type"), ("Bid_Region", "str")
    )
    assert csv_files.read_feature_types(spark, types_path) == {"Bid_Region": "str"}
    header = ("", "Product", "Min_List_Rev_Wkly", "Max_List_Rev_Wkly", "Off_Inc_Cap")
    caps_df = csv_files.read_incentive_caps(
        spark, write_csv(tmp_path / "caps.csv", header, (0, "1DA", 0, 50, 0.3))
    )
    assert_rows_equal(caps_df, [("1DA", 0.0, 50.0, 0.3)])
    with pytest.raises(ValueError, match="empty value"):
        csv_files.read_rollout_digits(
            spark, write_csv(tmp_path / "gap.csv", ("Digit", "On"), (1, ""))
        )
