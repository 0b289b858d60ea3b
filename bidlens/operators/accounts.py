"""Account revenue and ranking, lead account selection, and sales territory for each bid."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    expr,
    mode,
    struct,
    try_divide,
)

from bidlens.functions.numbers import round_for_comparison, all_not_null
from bidlens.rules import LeadRule, validate_choice
from bidlens.scaling.joins import repeat_rows
from bidlens.scaling.ordering import (
    sum_before,
    get_top_n_per_group,
    with_rank,
    with_running_aggregates,
)
from bidlens.sources.schemas import ACCOUNT, BID


def account_revenue(shipper_services: DataFrame) -> DataFrame:
    """Aggregate weekly ``list_rev`` by bid and account, excluding rows with a null account."""
    return (
        shipper_services.where(all_not_null(ACCOUNT))
        .groupBy(BID, ACCOUNT)
        .agg(expr("sum(shr_pjt_wvl_qy * shr_pjt_grs_rpp_a) AS list_rev"))
    )


def _revenue_desc_order() -> list[Column]:
    return [round_for_comparison("list_rev").desc_nulls_last(), col(ACCOUNT)]


def sort_accounts(revenue: DataFrame) -> DataFrame:
    """Sort accounts by bid, then by revenue descending."""
    return revenue.orderBy(BID, *_revenue_desc_order())


def first_accounts(revenue: DataFrame, page_size: int = 5) -> DataFrame:
    """Return the first ``page_size`` accounts in ``sort_accounts`` order."""
    return sort_accounts(revenue).limit(page_size)


def rank_accounts(revenue: DataFrame) -> DataFrame:
    """Add ``position``, the account's revenue rank in its bid (1 is largest); ties go to the lower account number."""
    return with_rank(revenue, [BID], _revenue_desc_order())


def top_accounts(revenue: DataFrame, n: int = 5) -> DataFrame:
    """Return each bid's top ``n`` accounts by revenue, with their share of the bid's total account revenue."""
    totals = revenue.groupBy(BID).agg(F.sum("list_rev").alias("bid_rev"))
    return (
        get_top_n_per_group(revenue, [BID], _revenue_desc_order(), n)
        .join(totals, BID)
        .select(
            BID,
            "position",
            ACCOUNT,
            "list_rev",
            try_divide("list_rev", "bid_rev").alias("revenue_share"),
        )
    )


def lead_candidates(revenue: DataFrame) -> DataFrame:
    """Return each bid's lead account by revenue and by account number, and whether the two differ."""
    rounded_revenue = round_for_comparison("list_rev")
    top_account = F.min(
        struct(
            rounded_revenue.isNull().alias("unknown"),
            (-rounded_revenue).alias("rank"),
            ACCOUNT,
            "list_rev",
        )
    )
    return (
        revenue.groupBy(BID)
        .agg(
            top_account[ACCOUNT].alias("lead_by_revenue"),
            top_account["list_rev"].alias("lead_list_rev"),
            F.min(ACCOUNT).alias("lead_by_number"),
            count("*").alias("account_count"),
        )
        .withColumn("differs", col("lead_by_revenue") != col("lead_by_number"))
    )


def lead_account(shipper_services: DataFrame, by: LeadRule = "number") -> DataFrame:
    """Return each bid's ``leadaccount``: the lowest account number, or the account with the highest revenue."""
    if validate_choice(LeadRule, by) == "number":
        return (
            shipper_services.where(all_not_null(ACCOUNT))
            .groupBy(BID)
            .agg(F.min(ACCOUNT).alias("leadaccount"))
        )
    leads = lead_candidates(account_revenue(shipper_services))
    return leads.select(BID, col("lead_by_revenue").alias("leadaccount"))


def sales_territory(shippers: DataFrame) -> DataFrame:
    """Return each bid's most frequent ``region`` and, independently, ``district``. Ties go to the lowest value."""
    return shippers.groupBy(BID).agg(
        mode("reg_nr", deterministic=True).alias("region"),
        mode("dis_nr", deterministic=True).alias("district"),
    )


def sort_shippers(shippers: DataFrame) -> DataFrame:
    """Sort shippers by bid, then by account descending, and add their rank within the bid as ``position``.

    Rows with the same account share a position. Duplicate rows are collapsed for ranking, then restored.
    """
    order = [desc_nulls_last(ACCOUNT)]
    row_counts = shippers.groupBy(shippers.columns).agg(count("*").alias("copies"))
    ranked = with_running_aggregates(
        row_counts, [BID], order, earlier=sum_before("copies")
    )
    return (
        repeat_rows(ranked, spread_by=[BID, ACCOUNT])
        .orderBy(BID, *order, "copy")
        .select(*shippers.columns, (col("earlier") + 1).alias("position"))
    )
