"""Build model features directly from the source tables and keep the stored master table up to date."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from bidlens.operators import (
    bids,
    headers,
    lines,
    master,
    prices,
    products,
    totals,
    zones,
)
from bidlens.plans.transform import build_headers
from bidlens.rules import DEFAULT_RULES, Rules
from bidlens.sources.schemas import BID_NUMBER
from bidlens.sources.store import TableStore
from bidlens.sources.tables import BidList, BidTables, bid_table, materialize_bid_list

MASTER = "master"


def build_prepared_headers(
    tables: BidTables, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the header table with parsed dates and labelled outcomes."""
    return headers.prepare_headers(build_headers(tables, rules), rules)


def build_product_lines(
    tables: BidTables,
    rules: Rules = DEFAULT_RULES,
    *,
    guidance: bool = True,
    tiers: bool = True,
) -> DataFrame:
    """Build classified lines in counted form, optionally skipping price guidance or billing tiers."""
    target_prices = tables.target_prices if guidance else None
    counted_lines = lines.build_counted_lines(
        tables.service_groups,
        tables.shipper_services,
        target_prices,
        rules,
        tiers=tiers,
    )
    return lines.prepare_lines(counted_lines, tables.service_products)


def _prepare_aggregation_inputs(
    tables: BidTables, rules: Rules, *, tiers: bool = True
) -> tuple[DataFrame, DataFrame | None]:
    """Return classified lines with guidance, using the cheapest plan, and any max factors needed to aggregate them."""
    if rules.scope != "bid":
        return build_product_lines(tables, rules, tiers=tiers), None
    inputs = tables.service_groups, tables.shipper_services, tables.target_prices
    counted_lines = lines.build_counted_lines(
        *inputs, rules, tiers=tiers, keep_superseded=True
    )
    return lines.prepare_lines(
        counted_lines, tables.service_products
    ), prices.get_max_factor_per_bid(tables.target_prices)


def build_product_totals(
    tables: BidTables, rules: Rules = DEFAULT_RULES, *, guidance: bool = True
) -> DataFrame:
    """Sum the measures per bid and product. Without ``guidance``, the target and estimate sums are null."""
    if not guidance:
        return totals.aggregate_product_totals(
            build_product_lines(tables, rules, guidance=False, tiers=False), rules
        )
    counted_lines, max_factors = _prepare_aggregation_inputs(tables, rules, tiers=False)
    return totals.aggregate_product_totals(counted_lines, rules, max_factors)


def build_product_features(
    tables: BidTables, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build all product-level features."""
    counted_lines, max_factors = _prepare_aggregation_inputs(tables, rules)
    return products.compute_product_features(counted_lines, rules, max_factors)


def build_bid_features(tables: BidTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build all bid-level features."""
    return bids.compute_bid_features(
        build_product_totals(tables, rules),
        build_prepared_headers(tables, rules),
        rules,
    )


def build_master(
    tables: BidTables,
    rules: Rules = DEFAULT_RULES,
    *,
    with_zones: bool = False,
    feature_types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Build the master table, optionally computing actual weight and zone shares and casting to ``feature_types``."""
    lookup = tables.service_products
    zone_profile = (
        zones.compute_zone_weight_profile(
            tables.zone_weights, tables.service_groups, lookup
        )
        if with_zones
        else None
    )
    counted_lines, max_factors = _prepare_aggregation_inputs(tables, rules)
    master_df = master.master_table(
        build_headers(tables, rules),
        counted_lines,
        lookup,
        zone_profile,
        rules,
        max_factors,
    )
    return (
        master.apply_feature_types(master_df, feature_types)
        if feature_types
        else master_df
    )


def write_master(
    tables: BidTables, store: TableStore, rules: Rules = DEFAULT_RULES, **options
) -> DataFrame:
    """Build and overwrite the stored master table. ``options`` are passed to ``build_master``."""
    return store.save(MASTER, build_master(tables, rules, **options))


def write_master_from_tables(
    header_table: DataFrame,
    line_table: DataFrame,
    lookup: DataFrame,
    store: TableStore,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run only the feature stage on caller-provided header and line tables, and write the master table."""
    return store.save(
        MASTER, master.master_table(header_table, line_table, lookup, rules=rules)
    )


def upsert_master(
    tables: BidTables,
    store: TableStore,
    changed_bids: BidList,
    rules: Rules = DEFAULT_RULES,
    **options,
) -> None:
    """Recompute only the changed bids and upsert them into the stored master table.

    Each bid's features are independent of other bids, so with the same rules and options the result
    equals a full rebuild. Products no longer present in a changed bid are deleted.
    """
    if rules.scope != "bid":
        raise ValueError(
            "features with portfolio scope depend on every bid and need a full rebuild"
        )
    changed_bids = materialize_bid_list(tables.spark, changed_bids)
    updates = build_master(tables.for_bids(changed_bids), rules, **options)
    store.merge(
        {MASTER: updates}, keys=bid_table(tables.spark, changed_bids).toDF(BID_NUMBER)
    )
