"""Transformations that add columns or expand one row into multiple rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    isnotnull,
    least,
    lit,
    sequence,
)

from sparkmarts.functions.text import list_items

COPIES_PER_CHUNK = 100_000


def derive_columns(df: DataFrame, **expressions: Column) -> DataFrame:
    """Add columns in the order given, so that each expression can reference earlier columns."""
    for name, expression in expressions.items():
        df = df.withColumn(name, expression)
    return df


def with_column_evaluated_once(
    df: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add a column that is evaluated once per row, however often it is referenced downstream.

    Predicate pushdown inlines a regular column's expression into every downstream filter on it. Wrapping the
    expression in a generator prevents this.
    """
    return df.withColumn(name, explode(array(expression)))


def with_non_null_column(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive column, evaluated once per row, and drop the rows where it is null."""
    return with_column_evaluated_once(df, name, expression).filter(isnotnull(name))


def explode_list(
    df: DataFrame, column: str, separator: str = ",", distinct: bool = False
) -> DataFrame:
    """Explode a delimited string into one row per trimmed, non-empty item. A null list produces no rows.

    Duplicate items within a list are kept unless ``distinct`` is set.
    """
    items = list_items(column, separator)
    return df.withColumn(column, explode(array_distinct(items) if distinct else items))


def repeat_rows(
    df: DataFrame, count_col: str, index_col: str, piece: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, adding a 1-based copy index as ``index_col``.

    To avoid skew, rows with more than ``piece`` copies are first split into chunks and repartitioned.
    """
    count = col(count_col).cast("long")
    one = lit(1).cast("long")
    unchunked = df.filter(count.between(1, piece)).withColumn(
        index_col, explode(sequence(one, count))
    )
    chunked = (
        df.filter(count > piece)
        .withColumn("_first", explode(sequence(one, count, lit(piece).cast("long"))))
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, "_first", *df.columns
        )
        .withColumn(
            index_col,
            explode(sequence("_first", least(col("_first") + (piece - 1), count))),
        )
        .drop("_first")
    )
    return unchunked.unionByName(chunked)
