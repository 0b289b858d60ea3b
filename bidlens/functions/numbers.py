"""Arithmetic that returns null for undefined results, and comparisons that do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide, when

ColumnOrName = Column | str

# Floating-point sums vary slightly with row order. Values within this tolerance compare as
# equal, so a share of exactly 0.8 gets the same flag in every run.
TOLERANCE = 1e-9


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing an existing Column through."""
    return col(value) if isinstance(value, str) else value


def all_not_null(*column_names: str) -> Column:
    """Check that all the columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in column_names))


def discount(net: ColumnOrName, gross: ColumnOrName) -> Column:
    """Return ``1 - net / gross``, or null if an operand is null or ``gross`` is 0."""
    return 1 - try_divide(net, gross)


def clamp(value: ColumnOrName, low: float, high: float | None = None) -> Column:
    """Clamp a value to the given bounds. Unlike ``greatest`` and ``least``, this preserves nulls."""
    value = as_column(value)
    clamped = when(value < low, low)
    if high is not None:
        clamped = clamped.when(value > high, high)
    return clamped.otherwise(value)


def above(value: ColumnOrName, threshold: Column | float) -> Column:
    """Check whether a value is above a threshold by more than the floating-point tolerance."""
    return as_column(value) > threshold + TOLERANCE


def below(value: ColumnOrName, threshold: Column | float) -> Column:
    """Check whether a value is below a threshold by more than the floating-point tolerance."""
    return as_column(value) < threshold - TOLERANCE


def null_as_false(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return condition.eqNullSafe(True)


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Sum a value, counting every row that fails the condition as 0."""
    return F.sum(when(condition, as_column(value)).otherwise(0.0))


def round_for_comparison(amount: ColumnOrName) -> Column:
    """Round a summed amount to the precision used for ranking and bucketing."""
    return F.round(amount, 4)


def stored_incentive(incentive: ColumnOrName) -> Column:
    """Round an incentive to the cell table's three decimal places, with ties rounded away from zero."""
    return F.round(incentive, 3)


def weight_in_pounds(quantity: ColumnOrName, unit: ColumnOrName) -> Column:
    """Parse a weight to two decimal places and convert ounces to pounds; return null for invalid input."""
    weight = as_column(quantity).try_cast("decimal(9,2)").cast("double")
    return weight / when(as_column(unit) == "OZ", 16.0).otherwise(1.0)
