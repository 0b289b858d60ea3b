"""Referential integrity and key uniqueness checks for the source tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline

from bidlens.functions.numbers import all_not_null
from bidlens.quality.completeness import count_rows
from bidlens.scaling.joins import union_by_name
from bidlens.sources.schemas import ACCOUNT, BID, GROUP_KEY
from bidlens.sources.tables import BidTables

_GROUP_CHILD_TABLES = (
    "shipper_services",
    "target_prices",
    "zone_weights",
    "ceiling_services",
    "incentive_cells",
    "accessorials",
)

# Maps each parent table to its key columns and the child tables that reference them.
RELATIONS = {
    "bids": ([BID], ("shippers", "service_groups", *_GROUP_CHILD_TABLES)),
    "service_groups": (GROUP_KEY, _GROUP_CHILD_TABLES),
    "shippers": ([BID, ACCOUNT], ("shipper_services",)),
}

# The expected unique key of each table.
GRAINS = {
    "shippers": [BID, ACCOUNT],
    "service_groups": GROUP_KEY,
    "shipper_services": [*GROUP_KEY, ACCOUNT],
    "target_prices": [*GROUP_KEY, "pnd_sts_cd", "trg_pse_fcr_nr"],
    "zone_weights": [
        *GROUP_KEY,
        "svc_grp_suf_nr",
        "del_zn_nr",
        "wgt_ms_unt_typ_cd",
        "wgt_cgy_wgy_qy",
    ],
    "incentive_cells": [*GROUP_KEY, "ncv_dtr_dat_typ_cd"],
}


def _count_orphans_for_parent(
    tables: BidTables, parent: str, key_cols: Sequence[str], children: Sequence[str]
) -> DataFrame:
    """Count orphan rows in all child tables of ``parent`` using one shuffle of pre-aggregated keys and no join."""
    filtered_tables = {
        name: tables[name].where(all_not_null(*key_cols))
        for name in (parent, *children)
    }
    counts_by_bid = (
        count_rows(filtered_tables, key_cols)
        .groupBy(BID)
        .agg(
            *[expr(f"sum({child}_rows) AS {child}_rows") for child in children],
            *[
                expr(f"sum(if({parent}_rows = 0, {child}_rows, 0)) AS {child}_orphans")
                for child in children
            ],
        )
    )
    summary_exprs = [
        f"""struct('{child}' AS child_table, '{parent}' AS parent_table,
                   zeroifnull(sum({child}_rows)) AS checked_rows,
                   zeroifnull(sum({child}_orphans)) AS orphan_rows,
                   count_if({child}_orphans > 0) AS orphan_bids)"""
        for child in children
    ]
    return counts_by_bid.selectExpr(
        f"array({', '.join(summary_exprs)}) AS findings"
    ).select(inline("findings"))


def count_orphan_rows(tables: BidTables) -> DataFrame:
    """Count rows that reference a missing bid, group or account, and the affected bids, per relation."""
    return union_by_name(
        _count_orphans_for_parent(tables, parent, key_cols, children)
        for parent, (key_cols, children) in RELATIONS.items()
    )


def check_key_uniqueness(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return a single-row summary of key uniqueness.

    Exact duplicates are harmless; distinct rows that share a key are conflicts.
    """
    return (
        df.groupBy(df.columns)
        .agg(expr("count(*) AS copies"))
        .groupBy(*key_cols)
        .agg(expr("sum(copies) AS key_rows"), expr("count(*) AS variants"))
        .selectExpr(
            "zeroifnull(sum(key_rows)) AS row_count",
            "zeroifnull(sum(variants)) AS distinct_rows",
            "count(*) AS distinct_keys",
            "count_if(variants > 1) AS conflicting_keys",
            "zeroifnull(max(key_rows)) AS most_rows_per_key",
        )
    )


def report_duplicate_keys(tables: BidTables) -> DataFrame:
    """Run ``check_key_uniqueness`` on every table with a declared grain and union the results."""
    return union_by_name(
        check_key_uniqueness(tables[name], key_cols).selectExpr(
            f"'{name}' AS source_table", "*"
        )
        for name, key_cols in GRAINS.items()
    )
