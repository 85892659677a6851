"""Sizes and quantities as text for people: '1.50 KiB', '20.00 thousand'."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, floor, get, least, length, lit

from sparkmarts.functions.columns import ColumnOrName
from sparkmarts.functions.numbers import rounded_ratio

# Unit suffixes for successive powers of 1024 and of 1000.
SIZE_UNITS = (" B", " KiB", " MiB", " GiB", " TiB", " PiB", " EiB")
QUANTITY_UNITS = ("", " thousand", " million", " billion", " trillion")


def readable_size(byte_count: ColumnOrName) -> Column:
    """Format an integer byte count in the largest applicable binary unit, rounded half-even to two decimal places."""
    bit_length = length(F.bin(F.abs(byte_count)))
    return _format_in_unit(byte_count, floor((bit_length - 1) / 10), 1024, SIZE_UNITS)


def readable_quantity(count: ColumnOrName) -> Column:
    """Format an integer in the largest applicable power of 1000, rounded half-even to two decimal places."""
    digit_count = length(F.abs(count).cast("string"))
    return _format_in_unit(count, floor((digit_count - 1) / 3), 1000, QUANTITY_UNITS)


def _format_in_unit(
    value: ColumnOrName, exponent: Column, base: int, units: Sequence[str]
) -> Column:
    exponent = least(exponent.cast("int"), lit(len(units) - 1))
    scaled_value = rounded_ratio(
        value, F.pow(lit(base), exponent).cast("long"), 2, "even"
    )
    return concat(scaled_value.cast("string"), get(lit(list(units)), exponent))
