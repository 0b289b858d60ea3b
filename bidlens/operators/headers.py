"""Build the bid header table: one row per bid with its status, dates, territory and outcome."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, month, when

from bidlens.functions.dates import (
    format_date,
    elapsed_days,
    parse_date,
    parse_formatted_date,
)
from bidlens.functions.labels import (
    category_label,
    is_open,
    request_reason_label,
    win_flag,
)
from bidlens.functions.numbers import flag
from bidlens.operators.accounts import lead_account, sales_territory
from bidlens.rules import DEFAULT_RULES, REJECTED, Rules, Scope, validate_choice
from bidlens.sources.schemas import BID, BID_NUMBER, STATUS, require_columns

# Maps bid table column names to header column names.
HEADER_NAMES = {
    BID: BID_NUMBER,
    STATUS: "status",
    "bid_sts_eff_dt": "statusdate",
    "nvp_bid_prp_dt": "proposeddate",
    "nvp_bid_ini_dt": "initiationdate",
}
DATE_COLUMNS = ("statusdate", "proposeddate", "initiationdate")
HEADER_COLUMNS = (
    *HEADER_NAMES.values(),
    "category",
    "region",
    "district",
    "requestreason",
    "leadaccount",
)

# If the source has no request reason column, its bids are treated as retention bids.
DEFAULT_REQUEST_REASON = "1"


def join_shipper_profile(
    bids: DataFrame, leads: DataFrame, territories: DataFrame
) -> DataFrame:
    """Inner join each bid to its lead account and territory. Bids missing either get no header."""
    return bids.join(leads, BID).join(territories, BID)


def select_header_columns(enriched_bids: DataFrame) -> DataFrame:
    """Select and rename the header columns, including the request reason if the source has it."""
    optional_cols = (
        ["requestreason"] if "requestreason" in enriched_bids.columns else []
    )
    category = category_label("nvp_bid_cgy_typ_cd").alias("category")
    return enriched_bids.withColumnsRenamed(HEADER_NAMES).select(
        *HEADER_NAMES.values(),
        category,
        "region",
        "district",
        "leadaccount",
        *optional_cols
    )


def build_bid_headers(
    bids: DataFrame,
    shippers: DataFrame,
    shipper_services: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build the header table, leaving dates as unparsed strings."""
    leads = lead_account(shipper_services, rules.lead_account_by)
    return select_header_columns(
        join_shipper_profile(bids, leads, sales_territory(shippers))
    )


def conform_header(headers: DataFrame) -> DataFrame:
    """Select exactly ``HEADER_COLUMNS``, raising if any is missing. Only the request reason has a default."""
    if "requestreason" not in map(str.lower, headers.columns):
        headers = headers.withColumn("requestreason", lit(DEFAULT_REQUEST_REASON))
    require_columns(headers.columns, HEADER_COLUMNS, "the header table")
    return headers.select(*HEADER_COLUMNS)


def parse_bid_dates(headers: DataFrame, other_formats: Sequence[str] = ()) -> DataFrame:
    """Parse the three date columns as timestamps; invalid values become null.

    ISO strings are always accepted. ``other_formats`` lists Spark date patterns to try as fallbacks.
    """
    dtypes = dict(headers.dtypes)

    def parse_column(name: str) -> Column:
        if dtypes[name] != "string":
            return parse_date(format_date(name))
        return coalesce(
            parse_date(name),
            *[parse_formatted_date(name, fmt) for fmt in other_formats]
        )

    return headers.withColumns({name: parse_column(name) for name in DATE_COLUMNS})


def proposal_lag(headers: DataFrame, scope: Scope = "bid") -> DataFrame:
    """Add ``proposed_lag``, the number of whole days from the bid's proposal date to its status date.

    With ``scope="portfolio"``, the lag is measured to the table's latest status date, added as ``as_of``.
    """
    if validate_choice(Scope, scope) == "bid":
        return headers.withColumn(
            "proposed_lag", elapsed_days("proposeddate", "statusdate")
        )
    with_as_of = headers.withColumn("as_of", headers.agg(F.max("statusdate")).scalar())
    return with_as_of.withColumn("proposed_lag", elapsed_days("proposeddate", "as_of"))


def expire_stale_proposals(
    headers: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add ``status_updated``, marking proposals open for longer than ``rules.proposal_life_days`` as rejected."""
    is_stale = is_open("status") & (col("proposed_lag") > rules.proposal_life_days)
    return headers.withColumn(
        "status_updated", when(is_stale, REJECTED).otherwise(col("status"))
    )


def outcome_flags(headers: DataFrame) -> DataFrame:
    """Add the open-proposal flag, and win flags for both the recorded and the updated status."""
    return headers.withColumns(
        {
            "proposalbid_flag": flag(is_open("status")),
            "win_flag": win_flag("status"),
            "win_flag_updated": win_flag("status_updated"),
        }
    )


def bid_calendar(headers: DataFrame) -> DataFrame:
    """Add the weeks from initiation to the status date, and the month of initiation."""
    return headers.withColumns(
        {
            "wks_since_init": elapsed_days("initiationdate", "statusdate") / 7,
            "month_of_bid": month("initiationdate"),
        }
    )


def prepare_headers(headers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parse dates, expire stale proposals, and label outcomes and reasons. No-op if already prepared."""
    if "proposed_lag" in map(str.lower, headers.columns):
        return headers
    return (
        conform_header(headers)
        .transform(parse_bid_dates, rules.date_formats)
        .transform(proposal_lag, rules.scope)
        .drop("as_of")
        .transform(expire_stale_proposals, rules)
        .transform(outcome_flags)
        .withColumn("request_reason_descr", request_reason_label("requestreason"))
        .transform(bid_calendar)
    )
