"""Test batch job outputs, failure handling and incremental updates."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, when

from bidlens.plans import features
from bidlens.quality.prices import ACCEPTED, REJECTED, quarantine_invalid_prices
from bidlens.rules import Rules
from bidlens.sources.schemas import BID
from bidlens.sources.store import TableStore
from tests.support import assert_rows_equal


def test_missing_zone_column_fails_build_instead_of_returning_empty_shares(tables):
    with pytest.raises(AnalysisException, match="pkgbol"):
        features.build_master(
            tables.using(zone_weights=tables.zone_weights.drop("pkgbol")),
            with_zones=True,
        )


def test_union_of_accepted_and_quarantined_prices_equals_input(spark, tables, tmp_path):
    store = TableStore(spark, str(tmp_path))
    quarantine_invalid_prices(tables.target_prices, store)
    assert_rows_equal(
        store.read(ACCEPTED).union(store.read(REJECTED).drop("reason")),
        tables.target_prices,
    )


def test_upsert_matches_full_rebuild(spark, tables, tmp_path):
    changed_bids = [
        row[BID] for row in tables.bids.where("nvp_bid_sts_cd = 'P'").collect()
    ]
    codes = tables.service_products.where("product = 'Import'").first()
    wrong_codes = {
        "mvm_drc_cd": codes.mvm_drc_cd,
        "svc_typ_cd": codes.svm_typ_cd,
        "svc_fea_typ_cd": codes.svc_fea_typ_cd,
    }
    miscoded_columns = {
        name: when(col(BID).isin(changed_bids), code).otherwise(col(name))
        for name, code in wrong_codes.items()
    }
    store = TableStore(spark, str(tmp_path))
    stale_df = features.write_master(
        tables.using(
            service_groups=tables.service_groups.withColumns(miscoded_columns)
        ),
        store,
    )

    features.upsert_master(tables, store, changed_bids)
    rebuilt_rows = features.build_master(tables).collect()
    assert stale_df.count() != len(rebuilt_rows)
    assert_rows_equal(store.read(features.MASTER), rebuilt_rows)
    with pytest.raises(ValueError, match="full rebuild"):
        features.upsert_master(tables, store, changed_bids, Rules(scope="portfolio"))
