"""Row filters, and predicates that can be evaluated against both rows and block-level min/max statistics."""

import operator
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from sparkmarts.functions.text import has_text


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


@dataclass(frozen=True)
class Between:
    """Predicate that ``column`` is between ``low`` and ``high``, inclusive."""

    column: str
    low: object
    high: object

    def matches(self) -> Column:
        return col(self.column).between(self.low, self.high)

    def may_match(self, min_value: Column, max_value: Column) -> Column:
        return (min_value <= self.high) & (max_value >= self.low)


@dataclass(frozen=True)
class OneOf:
    """Predicate that ``column`` is in ``values``."""

    column: str
    values: tuple[object, ...]

    def matches(self) -> Column:
        return col(self.column).isin(*self.values)

    def may_match(self, min_value: Column, max_value: Column) -> Column:
        return any_of(lit(value).between(min_value, max_value) for value in self.values)


Condition = Between | OneOf


def matches_all(conditions: Iterable[Condition]) -> Column:
    """AND the conditions into one predicate on bare columns, which Spark pushes down to the scan."""
    return all_of(condition.matches() for condition in conditions)


def drop_header_rows(df: DataFrame, key: str) -> DataFrame:
    """Drop rows where ``key`` is null or equals the column name, which removes CSV headers anywhere in the data."""
    return df.filter(col(key) != key)


def keep_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return df.filter(all_of(isnotnull(column) for column in columns))


def keep_non_blank(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` contain a non-space character. Values are not trimmed."""
    return df.filter(all_of(has_text(column) for column in columns))


def keep_like(df: DataFrame, column: str, patterns: Iterable[str]) -> DataFrame:
    """Keep rows that match any SQL LIKE pattern, where '_' matches one character and '%' matches any string."""
    return df.filter(any_of(col(column).like(pattern) for pattern in patterns))
