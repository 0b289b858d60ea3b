"""Transform stage: build the header and line tables from the extracted tables."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from bidlens.operators import headers, lines
from bidlens.quality.completeness import validate_extract
from bidlens.rules import DEFAULT_RULES, Rules
from bidlens.sources.schemas import BID
from bidlens.sources.store import TableStore
from bidlens.sources.tables import BidTables

log = logging.getLogger(__name__)

VALIDATION = "validation"
HEADERS = "headers"
LINES = "lines"

# A bid can be fully transformed only if it has rows in each of these tables.
TRANSFORM_INPUTS = (
    "bids",
    "shippers",
    "service_groups",
    "shipper_services",
    "target_prices",
)


def write_validation(
    extracted_tables: Mapping[str, DataFrame],
    store: TableStore,
    label: str | None = None,
    requested_bids: DataFrame | None = None,
) -> DataFrame:
    """Write row counts per bid and warn about bids with missing inputs. Invalid bids are reported, not dropped.

    If ``requested_bids`` is given, only their rows are replaced, and any that are absent from every table are
    also reported.
    """
    report = validate_extract(extracted_tables, TRANSFORM_INPUTS)
    if requested_bids is not None:
        report = requested_bids.join(report, BID, "left").fillna(0).fillna(False)
    store.put({VALIDATION: report}, requested_bids, label)
    report = (
        store.read(VALIDATION)
        if requested_bids is None
        else store.read(VALIDATION).join(requested_bids, BID, "left_semi")
    )
    invalid_count, example_bid = (
        report.where("NOT is_valid").selectExpr("count(*)", f"min({BID})").first()
    )
    if invalid_count:
        log.warning(
            "%d bids, such as %s, lack an input of the transform; see %s",
            invalid_count,
            example_bid,
            store.path,
        )
    return report


def build_headers(tables: BidTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build the header table for all bids in ``tables``."""
    return headers.build_bid_headers(
        tables.bids, tables.shippers, tables.shipper_services, rules
    )


def build_lines(tables: BidTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build the line table for all bids in ``tables``."""
    return lines.build_service_lines(
        tables.service_groups, tables.shipper_services, tables.target_prices, rules
    )


def build_transformed_tables(
    tables: BidTables, rules: Rules = DEFAULT_RULES
) -> dict[str, DataFrame]:
    """Build the header and line tables, keyed by name.

    Commit them atomically so that the feature stage never reads one without the other.
    """
    return {HEADERS: build_headers(tables, rules), LINES: build_lines(tables, rules)}
