"""Labels and predicates for source system codes. Matching is case- and whitespace-sensitive."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, substring, when

from bidlens import rules
from bidlens.functions.numbers import ColumnOrName, as_column


def first_match(cases: Mapping[object, Column], default: object = None) -> Column:
    """Return the first label whose condition is true, or ``default`` if none matches."""
    (label, condition), *remaining_cases = cases.items()
    case_expr = when(condition, label)
    for label, condition in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def _decode(code: Column, labels: Mapping[int, str], default: str) -> Column:
    return first_match(
        {label: code == value for value, label in labels.items()}, default
    )


def category_label(code: ColumnOrName) -> Column:
    """Map a customer category code to its label."""
    return _decode(as_column(code), rules.CATEGORIES, "Not known")


def request_reason_label(text: ColumnOrName) -> Column:
    """Map a request reason code to its label. Sellers enter it manually, so "01", "1.0" and " 1" all mean 1."""
    return _decode(
        as_column(text).try_cast("decimal(30,15)"), rules.REQUEST_REASONS, "Other"
    )


def competitor_label(
    carrier: ColumnOrName,
    main_codes: Iterable[int] = rules.DEFAULT_RULES.main_competitor_codes,
) -> Column:
    """Label a carrier code as the main competitor or other. Unknown carriers count as other."""
    is_main = as_column(carrier).isin(*main_codes)
    return when(is_main, rules.MAIN_COMPETITOR).otherwise(rules.OTHER_COMPETITOR)


def product_mode(product: ColumnOrName) -> Column:
    """Map a product to its mode."""
    product = as_column(product)
    return first_match(
        {mode: product.isin(*products) for mode, products in rules.MODES.items()},
        "Unknown",
    )


def is_won(status: ColumnOrName) -> Column:
    """Check whether the status indicates that the customer signed."""
    return as_column(status).isin(*rules.WON_STATUSES)


def is_lost(status: ColumnOrName) -> Column:
    """Check whether the status indicates that the customer declined."""
    return as_column(status) == rules.REJECTED


def is_decided(status: ColumnOrName) -> Column:
    """Check whether the status indicates that the customer either signed or declined."""
    return is_won(status) | is_lost(status)


def is_open(status: ColumnOrName) -> Column:
    """Check whether the status indicates that the offer is awaiting the customer's decision."""
    return as_column(status) == rules.PROPOSED


def win_flag(status: ColumnOrName) -> Column:
    """Encode a bid's outcome for the pricing model as "1", "0" or "Unclassified"."""
    return first_match({"1": is_won(status), "0": is_lost(status)}, "Unclassified")


def ends_with_digit(bid_number: ColumnOrName, digits: Iterable[int]) -> Column:
    """Check whether a bid number ends in one of ``digits``. The last digit assigns bids to experiment groups."""
    return substring(bid_number, -1, 1).isin([str(digit) for digit in digits])


def strip_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace; ``trim`` would leave tabs and line breaks."""
    return btrim(text, lit(" \t\n\r\f\v"))
