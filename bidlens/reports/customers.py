"""Customer reports: account history, broker accounts and bids linked by shared accounts."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    map_from_arrays,
    when,
)

from bidlens.functions.dates import elapsed_days, parse_date
from bidlens.functions.labels import ends_with_digit, is_decided, is_lost, is_won
from bidlens.functions.numbers import below, flag, all_not_null
from bidlens.rules import ROLLOUT_DIGITS
from bidlens.scaling.graph import get_hub_anchors, find_hub_components
from bidlens.scaling.joins import join_skewed, union_by_name
from bidlens.scaling.ordering import max_before, sum_before, with_running_aggregates
from bidlens.scaling.paths import find_nearest_sources
from bidlens.sources.schemas import ACCOUNT, BID, STATUS
from bidlens.sources.scratch import materialize

# Minimum support accepted by Spark's freqItems.
MIN_SUMMARY_SHARE = 1e-4

# Account timeline event types, in tie-break order: a bid's history lookup sorts first so that it
# excludes other events with the same timestamp.
_LOOKS_BACK, _BEGINS, _IS_DECIDED = range(3)


def build_account_history(bids: DataFrame, shippers: DataFrame) -> DataFrame:
    """Count each account's prior bids, wins and losses as of the start of each of its bids.

    Each bid is exploded into events on its accounts' timelines and aggregated with running totals, so a
    broker with a million bids needs only a sort rather than a quadratic self-join.
    """
    dated_bids = bids.select(
        BID,
        STATUS,
        parse_date("nvp_bid_ini_dt").alias("began"),
        parse_date("bid_sts_eff_dt").alias("decided"),
    ).where("began IS NOT NULL")
    # An outcome counts only after both the decision date and the bid's start date.
    outcome_time = when(
        is_decided(STATUS) & col("decided").isNotNull(), greatest("began", "decided")
    )
    event_times = {
        _LOOKS_BACK: col("began"),
        _BEGINS: col("began"),
        _IS_DECIDED: outcome_time,
    }
    timeline = map_from_arrays(lit(list(event_times)), array(*event_times.values()))
    events = (
        join_skewed(_get_bid_account_pairs(shippers), dated_bids, [BID], "inner")
        .select(ACCOUNT, BID, STATUS, explode(timeline).alias("event", "moment"))
        .where("moment IS NOT NULL")
    )
    is_start = col("event") == _BEGINS
    is_outcome = col("event") == _IS_DECIDED
    counts = {
        "prior_bids": sum_before(flag(is_start)),
        "prior_wins": sum_before(flag(is_outcome & is_won(STATUS))),
        "prior_losses": sum_before(flag(is_outcome & is_lost(STATUS))),
    }
    last_start = max_before(when(is_start, col("moment")))
    return (
        with_running_aggregates(
            events, [ACCOUNT], ["moment", "event", BID], **counts, last_start=last_start
        )
        .where(col("event") == _LOOKS_BACK)
        .select(
            ACCOUNT,
            BID,
            *counts,
            elapsed_days("last_start", "moment").alias("days_since_previous"),
        )
    )


def find_frequent_accounts(shippers: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find accounts, such as brokers, that make up at least ``min_share`` of all shipper rows.

    A single ``freqItems`` pass returns at most ``1 / min_share`` candidates with no false negatives. Only
    the candidates are then counted, which gives exact counts without shuffling all accounts.
    """
    accounts = shippers.where(all_not_null(ACCOUNT)).select(ACCOUNT)
    candidates = accounts
    if min_share >= MIN_SUMMARY_SHARE:
        freq_items = accounts.freqItems([ACCOUNT], min_share)
        candidate_keys = freq_items.select(
            explode(freq_items.columns[0]).alias(ACCOUNT)
        )
        candidates = accounts.join(broadcast(candidate_keys), ACCOUNT, "left_semi")
    return (
        candidates.groupBy(ACCOUNT)
        .agg(count("*").alias("row_estimate"))
        .withColumn("total_rows", accounts.agg(count("*")).scalar())
        .where(~below("row_estimate", min_share * col("total_rows")))
    )


def _get_bid_account_pairs(shippers: DataFrame) -> DataFrame:
    return shippers.where(all_not_null(ACCOUNT)).select(BID, ACCOUNT).distinct()


def find_customer_families(shippers: DataFrame) -> DataFrame:
    """Group bids into connected components by shared accounts, using the minimum bid number as the family ID."""
    edges = shippers.where(all_not_null(ACCOUNT)).select(BID, ACCOUNT)
    components = find_hub_components(edges).withColumnRenamed("vertex", BID)
    # Assign each account to its minimum bid number so that it is counted only once.
    account_anchors = get_hub_anchors(edges).selectExpr(
        f"anchor AS {BID}", "1 AS accounts"
    )
    members = (
        union_by_name(
            [shippers.selectExpr(BID, "0 AS accounts"), account_anchors, components]
        )
        .groupBy(BID)
        .agg(
            coalesce(F.max("component"), col(BID)).alias("component"),
            F.sum("accounts").alias("accounts"),
        )
    )
    members = materialize(members, "family-members")
    families = members.groupBy("component").agg(
        F.min(BID).alias("family_id"),
        count("*").alias("family_bids"),
        F.sum("accounts").alias("family_accounts"),
    )
    return join_skewed(members, families, ["component"]).drop("component", "accounts")


def compute_rollout_distance(
    shippers: DataFrame, digits: Iterable[int] = ROLLOUT_DIGITS
) -> DataFrame:
    """Compute the number of shared-account hops from each bid to the nearest rollout bid.

    Bids with null ``hops`` are not connected to any rollout bid and form an uncontaminated control group.
    """
    bids = shippers.select(BID).distinct()
    distances = find_nearest_sources(
        _get_bid_account_pairs(shippers), bids.where(ends_with_digit(BID, digits))
    )
    return bids.join(distances.toDF(BID, "hops", "nearest_on_bid"), BID, "left")
