"""Map services to products using the product lookup table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from bidlens.functions.numbers import null_as_false
from bidlens.rules import UNRELIABLE_PRODUCTS
from bidlens.scaling.joins import broadcast_if_small
from bidlens.sources.schemas import require_columns

# The three join keys that identify a product. The lookup and line tables use LINE_CODES; the
# service group table uses GROUP_CODES.
LINE_CODES = ["mvm_drc_cd", "svm_typ_cd", "svc_fea_typ_cd"]
GROUP_CODES = ["mvm_drc_cd", "svc_typ_cd", "svc_fea_typ_cd"]


def classify_lines(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add the ``product`` that exactly matches each line's codes, or null if there is no match."""
    return _join_product_lookup(lines, lookup, LINE_CODES)


def classify_groups(groups: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add the ``product`` that exactly matches each service group's codes, or null if there is no match."""
    return _join_product_lookup(groups, lookup, GROUP_CODES)


def _join_product_lookup(
    df: DataFrame, lookup: DataFrame, join_keys: list[str]
) -> DataFrame:
    require_columns(lookup.columns, [*LINE_CODES, "product"], "the product lookup")
    products = lookup.selectExpr(*LINE_CODES, "product").toDF(*join_keys, "product")
    classified = df.join(broadcast_if_small(products), join_keys, "left")
    return classified.selectExpr(*[f"`{name}`" for name in df.columns], "product")


def drop_unreliable_products(df: DataFrame) -> DataFrame:
    """Drop rows with a catch-all product. Rows with a null product are kept."""
    return df.where(~null_as_false(col("product").isin(*UNRELIABLE_PRODUCTS)))


def drop_unmapped_products(df: DataFrame) -> DataFrame:
    """Drop rows whose codes are not in the lookup."""
    return df.where("product IS NOT NULL")


def get_mapped_groups(groups: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return the service groups that map to a product, including catch-all products."""
    return drop_unmapped_products(classify_groups(groups, lookup))


def get_modelled_groups(groups: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return the service groups whose product is covered by the pricing model."""
    return drop_unreliable_products(get_mapped_groups(groups, lookup))


def group_list_revenue() -> Column:
    """Return an expression for the weekly list revenue of a service group row."""
    return col("bid_own_pjt_wvl_qy") * col("nvp_bid_frt_grr_a")
