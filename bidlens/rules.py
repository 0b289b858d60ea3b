"""Business codes and thresholds used in feature definitions."""

from dataclasses import dataclass
from typing import Literal, get_args

# Bid statuses. Accepted, cancelled and expired bids were all signed, so all three count as won.
WON_STATUSES = ("A", "C", "O")
REJECTED = "R"
PROPOSED = "P"

# Labels for the customer category and request reason codes.
CATEGORIES = {1: "National", 2: "Major", 3: "Key", 4: "Small"}
REQUEST_REASONS = {1: "RETENTION", 2: "PENETRATION", 3: "CONVERSION"}

# Products by shipping mode.
MODES = {
    "GND": ("GND_Com", "GND_Resi", "GND_USPS"),
    "AIR": ("1DA", "2DA", "3DA"),
    "IE": ("Import", "Export"),
    "GND_CWT": ("GND_CWT",),
    "AIR_CWT": ("Air_CWT",),
}
RESIDENTIAL_PRODUCTS = ("GND_Resi", "GND_USPS")

# Catch-all products whose prices are too heterogeneous for model training.
UNRELIABLE_PRODUCTS = ("GND_Unclassified", "Unknown")

# Labels for the competitor tracked separately in the features and for all other competitors.
MAIN_COMPETITOR = "FedEx"
OTHER_COMPETITOR = "Other"

# Mode code for the pricing model's surcharge responses, and the cell type the model may overwrite.
SURCHARGE_MODE = "ACY"
PROPOSED_CELL = "P"

# Last digits of the bid numbers that receive the model's recommendations.
ROLLOUT_DIGITS = (1,)

# Incentive tiers per surcharge type, keyed by lower bound. Residential (RES) thresholds are shares of
# the bid's revenue; ground (GDL) thresholds are weekly ground revenue.
SURCHARGE_BREAKS = {
    "RES": {0.1: 0.0, 0.15: 0.0, 0.2: 0.0, 0.27: 0.25, 0.35: 0.25},
    "GDL": {2000.0: 0.0, 5000.0: 0.0, 7000.0: 0.25, 10000.0: 0.25},
}

Scope = Literal["bid", "portfolio"]
LeadRule = Literal["number", "revenue"]


def validate_choice(choices: object, value: str) -> str:
    """Return ``value`` if the ``Literal`` type ``choices`` allows it; otherwise raise ``ValueError``."""
    if value not in get_args(choices):
        raise ValueError(f"{value!r} is not one of {get_args(choices)}")
    return value


@dataclass(frozen=True)
class Rules:
    """Options and thresholds for the feature build. The defaults match what the pricing model expects."""

    # Aggregation scope for the latest price factor, latest status date and mean freight share.
    # Only "bid" keeps a bid's features independent of the other bids in the run.
    scope: Scope = "bid"
    # Whether to select the lead account by lowest account number or highest revenue.
    lead_account_by: LeadRule = "number"
    # If True, count a service group once per account row, which overstates its amounts; otherwise count it once.
    line_per_account: bool = True
    # Fallback Spark date patterns, tried in order on non-ISO date strings.
    date_formats: tuple[str, ...] = ()

    # Carrier codes of the main competitor.
    main_competitor_codes: tuple[int, ...] = (15, 16, 60, 83)
    # Prior revenue covers one quarter.
    prior_period_weeks: int = 13
    # Replaces a line revenue of exactly 0 so that the line keeps a non-zero share and weight.
    zero_revenue: float = 0.01
    # Customers rarely reject a proposal explicitly, so those open for longer than this count as lost.
    proposal_life_days: int = 90

    # Thresholds on the share of revenue contested by the main competitor. Above the first, it is
    # the sole competitor; below the second, the competitors are third parties.
    main_competitor_share: float = 0.95
    third_party_share: float = 0.2

    # Share of new volume above which a bid is a conversion, and at or below which it is a retention.
    conversion_new_volume: float = 0.6
    retention_new_volume: float = 0.2

    # Revenue shares above which a bid is classified as concentrated in one service type.
    ground_centric_share: float = 0.8
    air_centric_share: float = 0.6
    residential_centric_share: float = 0.6
    international_centric_share: float = 0.4

    # Multiples of the estimate beyond which keyed-in competitor revenue is flagged as high or low.
    keyed_higher_factor: float = 1.2
    keyed_lower_factor: float = 0.8
    # Weekly list revenue below which a bid is classified as small.
    small_bid_revenue: float = 200.0

    def __post_init__(self) -> None:
        validate_choice(Scope, self.scope)
        validate_choice(LeadRule, self.lead_account_by)


DEFAULT_RULES = Rules()
