"""Tests for streaming jobs across restarts, with late-arriving and duplicate records."""

from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from bidlens.sources import lookups
from bidlens.sources.schemas import BID, GROUP
from bidlens.streaming.feeds import read_feed, replay
from bidlens.streaming.intake import BidReadiness, ProductRevenue
from bidlens.streaming.responses import (
    CeilingAlerts,
    CellPublisher,
    DailyMonitor,
    PricingSessions,
)
from tests.support import make_response, assert_rows_equal, table


class FakeFeed:
    """A streaming file source backed by a directory that tests append rows to."""

    def __init__(self, spark, base_dir, name):
        self._spark = spark
        self._folder = base_dir / name
        self._name = name
        self._folder.mkdir()
        self.stream = read_feed(spark, str(self._folder), name)

    def deliver(self, *rows):
        table(self._spark, self._name, rows).write.mode("append").parquet(
            str(self._folder)
        )


@pytest.fixture
def responses(spark, tmp_path):
    return FakeFeed(spark, tmp_path, "model_responses")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def run(job):
    return job.catch_up(state_partitions=2)


def simulate_crash_before_commit(job):
    """Fail a job after it writes a micro-batch but before the checkpoint commit, so a restart replays the batch."""
    original_apply = job._apply

    def apply_then_fail(batch_df, label):
        original_apply(batch_df, label)
        raise RuntimeError("made-up failure")

    job._apply = apply_then_fail
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        run(job)


def test_out_of_order_response_does_not_overwrite_newer_cell(spark, responses, folder):
    keys = [
        ("B1", "001", "P"),
        ("B1", "001", "P"),
        ("B1", "002", "P"),
        ("B1", "001", "C"),
    ]
    cells_df = table(spark, "incentive_cells", [(*key, 0.9, 0.0, 1.0) for key in keys])

    def make_job():
        return CellPublisher(
            responses.stream, cells_df, table(spark, "accessorials", []), folder
        )

    responses.deliver(
        make_response(1, 0.1, minute=30), make_response(2, 0.2, group="002")
    )
    simulate_crash_before_commit(make_job())
    responses.deliver(
        make_response(3, 0.3, minute=5),
        make_response(4, 0.4, group="002"),
        make_response(5, 0.5, group="003"),
    )
    expected = [
        (*key, value, 0.0, 1.0)
        for key, value in zip(keys, (0.1, 0.1, 0.4, 0.9), strict=True)
    ]
    assert_rows_equal(run(make_job()), expected)


def test_daily_monitor_deduplicates_responses(responses, folder):
    responses.deliver(make_response(1, 0.1), make_response(2, 0.5, minute=60 * 24 * 40))
    simulate_crash_before_commit(DailyMonitor(responses.stream, folder))
    responses.deliver(
        make_response(1, 0.1),
        make_response(3, 0.3),
        make_response(3, 0.3),
        make_response(4, None),
    )
    assert_rows_equal(
        run(DailyMonitor(responses.stream, folder)),
        [
            (date(2024, 1, 1), None, 3, 1, 0.2, 0.1, 0.3),
            (date(2024, 2, 10), None, 1, 0, 0.5, 0.5, 0.5),
        ],
    )


def test_replays_multi_file_table_in_place(spark, tmp_path, folder):
    df = table(
        spark, "model_responses", [make_response(i % 10, 0.5) for i in range(30)]
    )
    df.repartition(6).write.parquet(str(tmp_path / "model_responses.parquet"))
    job = DailyMonitor(
        replay(spark, str(tmp_path), "model_responses", batches=2), folder
    )
    assert_rows_equal(run(job).select("answers"), [(10,)])
    assert job.store.head().number == 2


def test_ceiling_alert_is_emitted_exactly_once(spark, responses, folder):
    cells_df = table(spark, "incentive_cells", [("B1", "001", "H", None, None, 0.3)])

    def make_job():
        return CeilingAlerts(
            responses.stream,
            cells_df,
            table(spark, "ceiling_services", [("B1", "001")]),
            folder,
        )

    responses.deliver(make_response(1, 0.4), make_response(2, 0.3))
    simulate_crash_before_commit(make_job())
    responses.deliver(
        make_response(1, 0.4), make_response(3, 0.5), make_response(4, 0.9, group="002")
    )
    assert_rows_equal(
        run(make_job()).select("response_id", "ceiling_incentive"), [(1, 0.3), (3, 0.3)]
    )


def test_late_response_merges_two_sessions(responses, folder):
    responses.deliver(
        make_response(1, 0.1, minute=10), make_response(2, None, minute=70)
    )
    assert run(PricingSessions(responses.stream, folder)).count() == 2
    responses.deliver(
        make_response(3, 0.3, minute=40), make_response(1, 0.1, minute=10)
    )
    merged_session = (
        "B1",
        datetime(2024, 1, 1, 0, 10),
        datetime(2024, 1, 1, 1, 10),
        3,
        0.3,
    )
    assert_rows_equal(run(PricingSessions(responses.stream, folder)), [merged_session])


def test_revenue_ignores_duplicate_groups_and_counts_changed_groups_again(
    spark, tmp_path, folder
):
    groups = FakeFeed(spark, tmp_path, "service_groups")
    lookup_df = table(spark, "service_products", [("1DA", "S", "N", "F")])
    row = {
        BID: "B1",
        GROUP: "001",
        "mvm_drc_cd": "N",
        "svc_typ_cd": "S",
        "svc_fea_typ_cd": "F",
    }
    row |= {"bid_own_pjt_wvl_qy": 2.0, "nvp_bid_frt_grr_a": 5.0, "cpe_svc_rpp_a": 0.0}

    groups.deliver(row)
    run(ProductRevenue(groups.stream, lookup_df, folder))
    groups.deliver(row | {"cpe_svc_rpp_a": -0.0}, row | {"bid_own_pjt_wvl_qy": 1.0})
    assert_rows_equal(
        run(ProductRevenue(groups.stream, lookup_df, folder)),
        [("B1", "1DA", 2, 3.0, 15.0)],
    )


def test_bid_is_listed_as_ready_exactly_once(spark, tmp_path, folder):
    bids = FakeFeed(spark, tmp_path, "bids")
    shippers = FakeFeed(spark, tmp_path, "shippers")

    def make_job():
        return BidReadiness({"bids": bids.stream, "shippers": shippers.stream}, folder)

    shippers.deliver({BID: "B1"}, {BID: "B2"})
    assert_rows_equal(
        run(make_job()), [("B1", 1, "bids", False), ("B2", 1, "bids", False)]
    )
    bids.deliver({BID: "B1"})
    simulate_crash_before_commit(make_job())
    shippers.deliver({BID: "B1"})
    assert_rows_equal(run(make_job()), [("B1", 3, "", True), ("B2", 1, "bids", False)])
    assert_rows_equal(make_job().ready_list(), [("B1",)])


@contextmanager
def unreadable(folders):
    """Temporarily corrupt a stored table's Parquet files so that any scan of them fails."""
    original_contents = {
        file: file.read_bytes()
        for folder in folders
        for file in Path(folder).glob("*.parquet")
    }
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


def test_lookup_prunes_buckets_by_batch_keys(spark, monkeypatch):
    monkeypatch.setattr(lookups, "ROWS_PER_BUCKET", 100)
    lookup = lookups.BucketedLookup(spark.range(1000), ["id"])
    candidate_ids = {row.id for row in lookup.around(spark.range(2)).collect()}
    assert {0, 1} <= candidate_ids and len(candidate_ids) < 300
    assert lookup.around(spark.range(0)).isEmpty()
