"""Reproducible random values.

Spark's ``rand`` and ``uuid`` depend on partitioning. These generators hash a seed, a name and the row key
instead, so a row gets the same values on any cluster and after any retry.
"""

import math
from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    char,
    concat,
    concat_ws,
    cos,
    lit,
    log1p,
    lower,
    lpad,
    pmod,
    shiftrightunsigned,
    sqrt,
    substring,
    timestamp_add,
    transform,
    xxhash64,
)

from sparkmarts.functions.dates import load_time

_FIRST_PRINTABLE, _PRINTABLE_COUNT = 32, 95


@dataclass(frozen=True)
class RandomColumnGenerator:
    """Generates reproducible random columns from ``row_key``. Different names produce independent values."""

    row_key: Column
    seed: int

    def bits(self, name: str) -> Column:
        """Generate 64 random bits as a signed integer. Distinct ``bigint`` keys never collide."""
        return xxhash64(lit(f"{self.seed}:{name}"), self.row_key)

    def uint32(self, name: str) -> Column:
        """Generate a uniform integer in [0, 2^32)."""
        return shiftrightunsigned(self.bits(name), 32)

    def uint64(self, name: str) -> Column:
        """Generate a uniform integer in [0, 2^64), as a decimal because Spark has no unsigned types."""
        return (self.bits(name) + lit(Decimal(2**63))).cast("decimal(20,0)")

    def below(self, name: str, upper_bound: int) -> Column:
        """Generate an integer in ``[0, upper_bound)``."""
        return pmod(self.bits(name), lit(upper_bound))

    def fraction(self, name: str) -> Column:
        """Generate a uniform double in [0, 1)."""
        return shiftrightunsigned(self.bits(name), 11) * 2.0**-53

    def normal(self, name: str, mean: float, deviation: float) -> Column:
        """Generate a normally distributed value using the Box-Muller transform."""
        radius = sqrt(log1p(-self.fraction(f"{name}.radius")) * -2.0)
        return (
            radius * cos(self.fraction(f"{name}.angle") * math.tau) * deviation + mean
        )

    def moment(self, name: str, start: datetime, end: datetime) -> Column:
        """Generate a timestamp in ``[start, end)`` with millisecond precision."""
        offset = self.below(name, (end - start) // timedelta(milliseconds=1))
        return timestamp_add("MILLISECOND", offset, load_time(start, "milliseconds"))

    def text(self, name: str, max_length: int) -> Column:
        """Generate a string of 0 to ``max_length`` printable ASCII characters."""
        char_seeds = array_repeat(
            self.bits(name), self.below(f"{name}.length", max_length + 1).cast("int")
        )

        def generate_char(bits: Column, index: Column) -> Column:
            return char(
                pmod(xxhash64(bits, index), lit(_PRINTABLE_COUNT)) + _FIRST_PRINTABLE
            )

        # One expression per character would make the generated code for wide rows too large for the JVM to compile.
        return array_join(transform(char_seeds, generate_char), "")

    def uuid(self, name: str) -> Column:
        """Generate a lowercase version 4 UUID. It embeds all 64 bits of one hash, so it is unique per row."""
        head, tail = (
            lpad(F.hex(self.bits(f"{name}.{part}")), 16, "0")
            for part in ("head", "tail")
        )
        variant = F.hex(self.below(f"{name}.variant", 4) + 8)
        groups = (
            substring(head, 1, 8),
            substring(head, 9, 4),
            concat(lit("4"), substring(head, 13, 3)),
            concat(variant, substring(head, 16, 1), substring(tail, 1, 2)),
            substring(tail, 3, 12),
        )
        return lower(concat_ws("-", *groups))
