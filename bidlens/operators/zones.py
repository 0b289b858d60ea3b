"""Distribution of each product's pieces across weight bands and delivery zones."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from bidlens.functions.numbers import weight_in_pounds
from bidlens.operators.catalog import get_modelled_groups
from bidlens.sources.schemas import BID, BID_NUMBER, GROUP_KEY, PRODUCT_KEY

# Zone value of the source's subtotal rows, which duplicate the piece counts of the individual zones.
ALL_ZONES = "ALL"

# The model's weight bands, each with its inclusive upper bound in pounds, and its zones.
WEIGHT_BANDS = {
    "0_0_5_lbs_pct": 0.5,
    "0_5625_1_lbs_pct": 1,
    "2_2_lbs_pct": 2,
    "3_3_lbs_pct": 3,
    "4_4_lbs_pct": 4,
    "5_5_lbs_pct": 5,
    "6_10_lbs_pct": 10,
    "11_15_lbs_pct": 15,
    "16_20_lbs_pct": 20,
    "21_25_lbs_pct": 25,
    "26_30_lbs_pct": 30,
    "31_40_lbs_pct": 40,
    "41_50_lbs_pct": 50,
    "51_75_lbs_pct": 75,
    "76_100_lbs_pct": 100,
    "101_535068_lbs_pct": math.inf,
}
ZONES = {
    f"{zone}_pct": zone
    for zone in ("2", "3", "4", "5", "6", "7", "8", "44", "45", "46")
}
SHARE_COLUMNS = (*WEIGHT_BANDS, *ZONES)


def filter_zone_rows(zone_weights: DataFrame) -> DataFrame:
    """Drop subtotal and null-zone rows, and add ``weight`` in pounds."""
    detail_rows = zone_weights.where(col("del_zn_nr") != ALL_ZONES)
    return detail_rows.withColumn(
        "weight", weight_in_pounds("wgt_cgy_wgy_qy", "wgt_ms_unt_typ_cd")
    )


def _aggregate_pieces_by_group(zone_weights: DataFrame) -> DataFrame:
    """Return one row per group with total ``pieces`` and the piece count for each weight band and zone."""
    when_clauses = " ".join(
        f"WHEN weight <= double('{upper_bound}') THEN {band}"
        for band, upper_bound in enumerate(WEIGHT_BANDS.values())
    )
    bucket_conditions = {
        **{name: f"band = {band}" for band, name in enumerate(WEIGHT_BANDS)},
        **{name: f"del_zn_nr = '{zone}'" for name, zone in ZONES.items()},
    }
    return (
        filter_zone_rows(zone_weights)
        .withColumn("band", expr(f"CASE {when_clauses} END"))
        .groupBy(GROUP_KEY)
        .agg(
            expr("sum(pkgbol) AS pieces"),
            *[
                expr(f"sum(if({condition}, pkgbol, 0)) AS `{name}`")
                for name, condition in bucket_conditions.items()
            ],
        )
    )


def compute_zone_weight_profile(
    zone_weights: DataFrame,
    groups: DataFrame,
    lookup: DataFrame,
    *,
    keep_empty: bool = False,
) -> DataFrame:
    """Compute the share of pieces in each of 16 weight bands and 10 zones, per bid and product.

    Pieces of unknown weight or in other zones count only in the denominator. Products without zone rows
    are omitted, or get null shares if ``keep_empty`` is set.
    """
    products = (
        get_modelled_groups(groups, lookup).select(*GROUP_KEY, "product").distinct()
    )
    return (
        products.join(
            _aggregate_pieces_by_group(zone_weights),
            GROUP_KEY,
            "left" if keep_empty else "inner",
        )
        .withColumnRenamed(BID, BID_NUMBER)
        .groupBy(PRODUCT_KEY)
        .agg(
            *[
                expr(f"try_divide(sum(`{name}`), sum(pieces)) AS `{name}`")
                for name in SHARE_COLUMNS
            ]
        )
    )


def impute_column_means(
    df: DataFrame, columns: Sequence[str] = SHARE_COLUMNS
) -> DataFrame:
    """Fill nulls with the column mean and flag the affected rows in ``was_imputed``.

    All-null columns stay null.
    """
    quoted_columns = {name: f"`{name}`" for name in columns}
    means = df.agg(
        expr(
            f"struct({', '.join(f'avg({name}) AS {name}' for name in quoted_columns.values())})"
        )
    )
    imputed_columns = {
        name: expr(f"coalesce({column}, _means.{column})")
        for name, column in quoted_columns.items()
    }
    has_nulls = expr(
        " OR ".join(f"{column} IS NULL" for column in quoted_columns.values())
    )
    return (
        df.withColumn("_means", means.scalar())
        .withColumns({**imputed_columns, "was_imputed": has_nulls})
        .drop("_means")
    )
