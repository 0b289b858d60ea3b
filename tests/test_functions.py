from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from bidlens.functions import dates, labels, numbers
from tests.support import create_df


def assert_column_mapping(spark, function, data_type, cases):
    """Assert that a column function maps each key of ``cases`` to its value."""
    result_df = create_df(
        spark, f"value {data_type}", [(value,) for value in cases]
    ).select("value", function("value"))
    assert dict(map(tuple, result_df.collect())) == cases


def test_parses_only_valid_iso_dates_in_range(spark):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "1677-09-22": datetime(1677, 9, 22),
        "2262-04-11 12:00:00": datetime(2262, 4, 11, 12),
    }
    invalid = [
        "2023-02-29",
        "2024",
        "2024-2-9",
        "2024-02-09T00:00:00Z",
        "1677-09-21",
        "9999-12-31",
        "",
        None,
    ]
    assert_column_mapping(
        spark, dates.parse_date, "string", valid | dict.fromkeys(invalid)
    )


def test_elapsed_days_round_down(spark):
    def days_since_noon(end):
        return dates.elapsed_days(lit("2024-01-01 12:00:00").cast("timestamp_ntz"), end)

    cases = {
        datetime(2024, 1, 1, 10): -1,
        datetime(2024, 1, 2, 11): 0,
        datetime(2024, 1, 2, 12): 1,
        None: None,
    }
    assert_column_mapping(spark, days_since_noon, "timestamp_ntz", cases)


def test_request_reason_codes_are_parsed_as_numbers(spark):
    known = {
        "1": "RETENTION",
        "01": "RETENTION",
        "2.0": "PENETRATION",
        " 3 ": "CONVERSION",
    }
    unknown = dict.fromkeys(["2.5", "4", "1d", "x", "", None], "Other")
    assert_column_mapping(spark, labels.request_reason_label, "string", known | unknown)


@pytest.mark.parametrize(
    ("function", "kind", "cases"),
    [
        (
            labels.category_label,
            "int",
            {1: "National", 4: "Small", 0: "Not known", None: "Not known"},
        ),
        (
            labels.competitor_label,
            "int",
            {15: "FedEx", 83: "FedEx", 7: "Other", None: "Other"},
        ),
        (
            labels.win_flag,
            "string",
            {"C": "1", "R": "0", "a": "Unclassified", None: "Unclassified"},
        ),
        (
            labels.product_mode,
            "string",
            {"2DA": "AIR", "Air_CWT": "AIR_CWT", "Export": "IE", "x": "Unknown"},
        ),
        (
            labels.strip_whitespace,
            "string",
            {"\t FedEx\r\n": "FedEx", "a b": "a b", None: None},
        ),
        (
            numbers.stored_incentive,
            "double",
            {0.0625: 0.063, -0.0625: -0.063, 1.0005: 1.001, None: None},
        ),
    ],
)
def test_column_functions_return_expected_values(spark, function, kind, cases):
    assert_column_mapping(spark, function, kind, cases)


def test_ends_with_digit_matches_only_listed_digits(spark):
    assert_column_mapping(
        spark,
        lambda bid: labels.ends_with_digit(bid, [1]),
        "string",
        {"Q21": True, "Q12": False, "Q1X": False},
    )
    assert_column_mapping(
        spark, lambda bid: labels.ends_with_digit(bid, []), "string", {"Q21": False}
    )


def test_clamp_preserves_null(spark):
    cases = {-1.0: 0.0, 0.5: 0.5, 2.0: 1.0, None: None}
    assert_column_mapping(
        spark, lambda value: numbers.clamp(value, 0.0, 1.0), "double", cases
    )


def test_floating_point_error_does_not_set_flag(spark):
    cases = {0.1 + 0.2: 0, 0.3001: 1, None: 0}
    assert_column_mapping(
        spark, lambda value: numbers.flag(numbers.above(value, 0.3)), "double", cases
    )


def test_ounces_are_rounded_before_conversion_to_pounds(spark):
    cases = {
        "8": 0.5,
        " 0016 ": 1.0,
        "2.125": 2.13 / 16,
        "150+": None,
        "2,5": None,
        "99999999": None,
    }
    assert_column_mapping(
        spark, lambda text: numbers.weight_in_pounds(text, lit("OZ")), "string", cases
    )
    assert_column_mapping(
        spark,
        lambda text: numbers.weight_in_pounds(text, lit("oz")),
        "string",
        {"8": 8.0},
    )
