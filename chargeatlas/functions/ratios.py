"""Ratios and their rounding rules. A null operand or a zero divisor never raises an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, try_divide, when

from chargeatlas.functions.columns import ColumnOrName, as_column


def _decimal_quotient(
    numerator: ColumnOrName, denominator: ColumnOrName, digits: int
) -> Column:
    dtype = f"decimal({digits},0)"
    return try_divide(
        as_column(numerator).cast(dtype), as_column(denominator).cast(dtype)
    )


def scaled_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, per: int = 1, digits: int = 1
) -> Column:
    """Compute the ratio of two integers using the rounding rule for all published rates.

    The exact quotient is rounded to six decimals, multiplied by ``per`` and rounded to
    ``digits``, half away from zero both times. So 700 stations for 830,000 people gives 84.3
    per 100,000, not 84.34. Decimal arithmetic avoids floating-point error when rounding ties.
    """
    quotient = _decimal_quotient(numerator, denominator, 38).cast("decimal(25,6)")
    return F.round(quotient * per, digits).cast("double")


def rounded_quotient(
    numerator: ColumnOrName, denominator: ColumnOrName, digits: int
) -> Column:
    """Return the exact quotient of two integers as a decimal, rounded once."""
    return F.round(_decimal_quotient(numerator, denominator, 19), digits)


def ratio_or_zero(
    numerator: ColumnOrName, denominator: ColumnOrName, per: int = 1
) -> Column:
    """Return a floating-point ratio to one decimal for charts; 0 unless the divisor is positive."""
    denominator = as_column(denominator)
    tenths = floor(as_column(numerator) / denominator * (per * 10) + 0.5)
    return when(denominator > 0, tenths / 10).otherwise(0.0)


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return an unrounded percentage, or null if ``total`` is 0."""
    return try_divide(as_column(part) * 100.0, total)


def growth_percent(current: ColumnOrName, prior: ColumnOrName) -> Column:
    """Return percent growth rounded half up to an integer, or null if ``prior`` is null or 0."""
    scaled_change = (as_column(current) - as_column(prior)) * 100
    return rounded_quotient(scaled_change, prior, 0).cast("bigint")


def ratio_of_sums(
    numerator: ColumnOrName, denominator: ColumnOrName, per: int = 1
) -> Column:
    """Aggregate a group into an unrounded ratio of sums, weighting each row by its denominator."""
    return try_divide(F.sum(numerator) * float(per), F.sum(denominator))
