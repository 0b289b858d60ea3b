"""Validation of target prices (guidance) and the competitor prices that sellers key in."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, when

from bidlens.functions.labels import first_match
from bidlens.functions.numbers import above, discount
from bidlens.operators.prices import (
    ESTIMATE,
    FACTOR,
    HIGH,
    LOW,
    NOMINAL,
    get_effective_prices,
)
from bidlens.scaling.joins import join_skewed
from bidlens.sources.schemas import GROUP_KEY
from bidlens.sources.store import TableStore

ACCEPTED = "accepted"
REJECTED = "rejected"


def _rejection_reason() -> Column:
    low = col(LOW)
    nominal = col(NOMINAL)
    high = col(HIGH)
    return first_match(
        {
            "missing_factor": col(FACTOR).isNull(),
            "missing_price": low.isNull() | nominal.isNull() | high.isNull(),
            "not_positive": least(low, nominal, high) <= 0,
            "inverted_range": low > high,
            "nominal_outside_range": ~nominal.between(low, high),
        }
    )


def validate_target_prices(prices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split target prices into accepted and rejected rows. Rejected rows record the first failed check in ``reason``."""
    validated = prices.withColumn("reason", _rejection_reason())
    return validated.where("reason IS NULL").drop("reason"), validated.where(
        "reason IS NOT NULL"
    )


def quarantine_invalid_prices(prices: DataFrame, store: TableStore) -> None:
    """Write accepted and rejected target prices in one commit. Every input row goes to one of the two tables."""
    accepted, rejected = validate_target_prices(prices)
    store.replace({ACCEPTED: accepted, REJECTED: rejected})


def check_keyed_prices(
    service_groups: DataFrame, prices: DataFrame, tolerance: float = 0.2
) -> DataFrame:
    """Validate keyed competitor prices, falling back to the estimated price where they are implausible.

    A keyed price is plausible if its implied discount is within ``tolerance`` of the estimated discount.
    """
    keyed_price = col("cpe_svc_rpp_a")
    freight_price = col("own_prj_grs_rpp_a")
    estimates = get_effective_prices(prices).where(col(ESTIMATE) > 0)
    keyed_incentive = discount(keyed_price, freight_price)
    estimated_incentive = discount(ESTIMATE, freight_price)
    is_plausible = ~above(F.abs(keyed_incentive - estimated_incentive), tolerance)
    return join_skewed(
        service_groups.where((keyed_price > 0) & (freight_price > 0)),
        estimates,
        GROUP_KEY,
        "inner",
    ).select(
        *GROUP_KEY,
        keyed_incentive.alias("keyed_incentive"),
        estimated_incentive.alias("estimated_incentive"),
        is_plausible.alias("is_plausible"),
        when(is_plausible, keyed_price).otherwise(col(ESTIMATE)).alias("checked_price"),
    )
