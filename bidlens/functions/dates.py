"""Timezone-naive date helpers. Results do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    floor,
    lit,
    substring,
    try_to_timestamp,
    unix_seconds,
    when,
)

from bidlens.functions.numbers import ColumnOrName, as_column

# A cast alone would also accept partial dates such as "2024" and strings with a time zone.
ISO_DATE_PATTERN = r"\A\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?\z"

# Date range supported by the pricing model's nanosecond timestamps. The source system's sentinel
# values for "unknown", 0001-01-01 and 9999-12-31, are out of range.
MIN_DATE = "1677-09-22"
MAX_DATE = "2262-04-11"

SECONDS_PER_DAY = 86_400


def parse_date(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss``; return null for other formats and sentinel dates."""
    text = as_column(text)
    in_range = substring(text, 1, len(MIN_DATE)).between(MIN_DATE, MAX_DATE)
    return when(text.rlike(ISO_DATE_PATTERN) & in_range, text.try_cast("timestamp_ntz"))


def parse_formatted_date(text: ColumnOrName, pattern: str) -> Column:
    """Parse like ``parse_date``, but with a Spark datetime pattern. Uses UTC to avoid DST gaps."""
    utc_timestamp = try_to_timestamp(concat(text, lit(" Z")), lit(f"{pattern} X"))
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return parse_date(
        format_date(epoch + unix_seconds(utc_timestamp).cast("interval second"))
    )


def format_date(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, or a date as ``yyyy-MM-dd``."""
    return substring(as_column(timestamp).cast("string"), 1, len("yyyy-MM-dd HH:mm:ss"))


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the days from ``start`` to ``end``, rounded down, so minus two hours gives -1."""
    return floor((as_column(end) - as_column(start)).cast("long") / SECONDS_PER_DAY)
