"""Column expressions for ratios, exact rounding and bucketing."""

from collections.abc import Mapping
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, signum, try_divide, try_mod, when

from sparkmarts.functions.columns import ColumnOrName, as_column

RoundingMode = Literal["away", "even"]


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a double, or null if the denominator is zero."""
    return try_divide(as_column(numerator).cast("double"), denominator)


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``100 * part / total`` without rounding, or null if ``total`` is zero."""
    return try_divide(as_column(part) * 100.0, total)


def growth_percent(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the percentage change from ``previous`` to ``current`` without rounding."""
    return percent(as_column(current) - as_column(previous), previous)


def decimal_mean(total: ColumnOrName, count: ColumnOrName, scale: int) -> Column:
    """Compute the mean, as a double, from the exact sum of decimals with the given ``scale``.

    Spark's decimal ``avg`` keeps only four extra decimal places. Dividing two integers avoids that precision loss
    and ensures that equal means compare equal.
    """
    return safe_ratio(as_column(total) * 10**scale, as_column(count) * float(10**scale))


def round_with_mode(value: ColumnOrName, scale: int, mode: RoundingMode) -> Column:
    """Round to ``scale`` decimal places, with ties rounded ``away`` from zero or to ``even``."""
    return bround(value, scale) if mode == "even" else F.round(value, scale)


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int, mode: RoundingMode
) -> Column:
    """Divide an integer by a non-negative integer, rounding exactly to ``scale`` decimal places (at most four).

    Returns null if the denominator is zero. A limited-precision quotient cannot distinguish ties from near-ties, so
    the quotient is truncated exactly after one extra digit and a 5 is appended if there is a remainder. This prevents
    a value just past the midpoint from being treated as a tie.
    """
    denominator = as_column(denominator)
    multiplier = 10 ** (scale + 1)
    scaled = as_column(numerator).cast("decimal(38,0)") * multiplier
    remainder = try_mod(scaled, denominator)
    scaled_quotient = try_divide(scaled - remainder, denominator) + (
        signum(remainder) / 2
    ).cast("decimal(1,1)")
    return round_with_mode(scaled_quotient / multiplier, scale, mode)


def rounded_percent(
    part: ColumnOrName, total: ColumnOrName, mode: RoundingMode
) -> Column:
    """Return ``100 * part / total`` for integer inputs as a double, rounded exactly to two decimal places."""
    return rounded_ratio(
        as_column(part).cast("decimal(34,0)") * 100, total, 2, mode
    ).cast("double")


def reduction_percent(before: ColumnOrName, after: ColumnOrName) -> Column:
    """Return the percentage decrease from ``before`` to ``after`` to two decimal places; negative for an increase."""
    return rounded_percent(as_column(before) - as_column(after), before, "even")


def bucketize(
    value: ColumnOrName, upper_bounds: Mapping[str, float], otherwise: str
) -> Column:
    """Return the first label whose upper bound is at least ``value``, else ``otherwise``. Null input returns null."""
    value = as_column(value)
    label = when(value.isNull(), None)
    for name, bound in upper_bounds.items():
        label = label.when(value <= bound, name)
    return label.otherwise(otherwise)
