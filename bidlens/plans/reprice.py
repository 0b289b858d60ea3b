"""End-to-end repricing: build features, price bids with the built-in model, and publish the prices."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from bidlens.functions.numbers import all_not_null
from bidlens.models.pricing import optimise_incentives, fit_demand_curves
from bidlens.operators import recommendations as recs
from bidlens.operators.limits import map_groups_to_products
from bidlens.plans.etl import EtlRun
from bidlens.plans.features import MASTER
from bidlens.plans.publish import CELLS
from bidlens.rules import DEFAULT_RULES, ROLLOUT_DIGITS, Rules
from bidlens.scaling.joins import join_skewed
from bidlens.sources.schemas import BID, BID_NUMBER
from bidlens.sources.store import TableStore
from bidlens.sources.tables import BidTables

PRICES = "prices"


def build_group_recommendations(prices: DataFrame, tables: BidTables) -> DataFrame:
    """Join each priced product's incentives to its service groups, excluding surcharge groups."""
    priced_products = prices.where(all_not_null(*recs.CELL_VALUES)).withColumnRenamed(
        BID_NUMBER, BID
    )
    group_products = map_groups_to_products(
        tables.service_groups, tables.service_products
    )
    eligible_groups = recs.exclude_accessorial_groups(
        group_products, tables.accessorials
    )
    return join_skewed(eligible_groups, priced_products, [BID, "product"], "inner")


def reprice_and_publish(
    source: BidTables,
    output_dir: str,
    name: str | None = None,
    *,
    origin: str = "",
    rules: Rules = DEFAULT_RULES,
    rollout_digits: Sequence[int] = ROLLOUT_DIGITS,
) -> TableStore:
    """Price every bid, update the proposed cells of rollout bids, and return the cell store.

    The run extends an ``EtlRun`` and resumes in the same way. All prices are stored
    under ``price``, so bids outside the rollout can be compared with the prices they would have received.
    """
    etl = EtlRun(
        source,
        output_dir,
        name,
        origin=origin,
        rules=rules,
        rollout_digits=rollout_digits,
        with_zones=True,
    )
    etl.run(stop_after="features")
    feature_store = etl.stores["features"]
    snapshot_tables = etl.snapshot.restore().using(
        service_products=source.service_products
    )

    price_store = TableStore(source.spark, f"{output_dir}/price")
    label = f"from features {feature_store.head().number}"
    if not price_store.has_label(label):
        demand_curves = fit_demand_curves(
            feature_store.read(MASTER),
            snapshot_tables,
            f"{output_dir}/models/{uuid.uuid4().hex}",
        )
        price_store.replace(
            {PRICES: optimise_incentives(demand_curves, source.incentive_caps)}, label
        )

    cell_store = etl.stores["publish"]
    label = f"{etl.identity} from price {price_store.head().number}"
    if not cell_store.has_label(label):
        recommendations = build_group_recommendations(
            price_store.read(PRICES), snapshot_tables
        )
        cell_store.replace(
            {
                CELLS: recs.update_incentive_cells(
                    source.incentive_cells, recommendations, rollout_digits
                )
            },
            label,
        )
    return cell_store
