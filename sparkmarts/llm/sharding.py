"""Hilbert curve sharding, which enables data skipping for filters on any of several columns.

Each dimension is bucketed into equal-frequency cells. Cells that are adjacent on the curve are close in every
dimension, and each shard is a contiguous range of rows in curve order. Only built-in Spark functions are used.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    expr,
    floor,
    get,
    getbit,
    grouping_id,
    left,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftleft,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import StringType

from sparkmarts.llm.columns import integer_array, unique_column_name
from sparkmarts.operators.ordering import range_partition_and_sort
from sparkmarts.session import get_shuffle_partitions
from sparkmarts.workspace import Intermediates, materialize

MAX_DIMENSIONS = 6
# String cell boundaries are truncated to this length to bound their size; strings with the same prefix share a cell.
_BOUNDARY_CHARACTERS = 256


def assign_hilbert_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    shards: int,
    ties: Sequence[str] = (),
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index``, a zero-based ``shard``, and ``slot``, the zero-based row number within the shard.

    Shard row counts differ by at most one, even on skewed data; with fewer rows than shards, some shards are empty.
    Each of the ``dimensions`` has up to ``2 ** bits`` cells, with nulls sorted first. Rows within a cell are ordered
    by the tie-breaker columns in ``ties``; include a unique key to make the assignment deterministic.
    """
    if (
        shards < 1
        or not 1 <= len(dimensions) <= MAX_DIMENSIONS
        or not 1 <= bits * len(dimensions) <= 62
    ):
        raise ValueError(
            f"Sharding takes a shard or more, 1 to {MAX_DIMENSIONS} dimensions, and up to 62 bits in all"
        )
    cells_col = unique_column_name(df, "cells")
    with Intermediates(df.sparkSession, "sharding") as intermediates:
        source = intermediates.materialize(df)
        bucketed = source.withColumn(
            cells_col, array(*_quantile_cells(source, dimensions, bits, intermediates))
        )
        indexed = bucketed.withColumn(
            "curve_index", hilbert_index(col(cells_col), len(dimensions), bits)
        ).drop(cells_col)
        rows = indexed.select(struct("*").alias("row"))
        ordered = materialize(
            _range_partition(
                rows, [col("row")[name] for name in ("curve_index", *ties)]
            ),
            "curve",
        )

    partition_offset, total = _partition_offsets(ordered, count("*"))
    # monotonically_increasing_id stores the partition id in the upper bits.
    row_number = (
        partition_offset + col("serial") - shiftleft(col("slice").cast("bigint"), 33)
    )
    row_number_col = unique_column_name(indexed, "number")
    shard_sql = f"{row_number_col} * {shards} DIV {max(total, 1)}L"
    slot_sql = (
        f"{row_number_col} - (({shard_sql}) * {total}L + {shards - 1}) DIV {shards}"
    )
    numbered = ordered.select("row.*", row_number.alias(row_number_col))
    return numbered.withColumns(
        {"shard": expr(shard_sql).cast("int"), "slot": expr(slot_sql)}
    ).drop(row_number_col)


def write_shards(sharded: DataFrame, path: str, file_rows: int = 1_000_000) -> None:
    """Write Parquet partitioned by shard to a new ``path``.

    Each file covers a contiguous range of the curve, which keeps its min/max statistics tight.
    """
    file_index = floor(col("slot") / file_rows)
    ordered = sharded.repartitionByRange("shard", file_index).sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.option("maxRecordsPerFile", file_rows).parquet(
        path, partitionBy="shard"
    )


def shard_bounds(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's row count (``rows``) and the per-dimension min/max values that readers use for pruning."""
    bounds = [
        agg_fn(name).alias(f"{agg_fn.__name__}_{name}")
        for name in dimensions
        for agg_fn in (F.min, F.max)
    ]
    return sharded.groupBy("shard").agg(count("*").alias("rows"), *bounds)


def hilbert_index(cells: Column, dimensions: int, bits: int) -> Column:
    """Compute the Hilbert index of an array of ``dimensions`` integer coordinates of ``bits`` bits each."""
    digits, next_states = (
        integer_array(table) for table in _build_hilbert_tables(dimensions)
    )

    def encode_level(acc: Column, bit: Column) -> Column:
        corner = sum(
            getbit(cells[axis], bit).cast("int") * (1 << axis)
            for axis in range(dimensions)
        )
        transition = (shiftleft(acc["state"], dimensions) + corner).cast("int")
        index = shiftleft(acc["index"], dimensions) + digits[transition]
        return struct(next_states[transition].alias("state"), index.alias("index"))

    initial = struct(
        lit(0).cast("bigint").alias("state"), lit(0).cast("bigint").alias("index")
    )
    return aggregate(
        sequence(lit(bits - 1), lit(0)), initial, encode_level, lambda acc: acc["index"]
    )


def _build_hilbert_tables(dimensions: int) -> tuple[list[int], list[int]]:
    """Build lookup tables that map (state, corner) to the sub-cube's index digit and the next state.

    A state is a cube orientation: the curve's entry corner and exit axis (Hamilton, "Compact Hilbert Indices",
    2006).
    """
    num_corners = 1 << dimensions
    gray_codes = [digit ^ digit >> 1 for digit in range(num_corners)]

    def rotate_left(corner: int, shift: int) -> int:
        return (corner << shift | corner >> dimensions - shift) % num_corners

    digits, next_states = [], []
    for axis in range(dimensions):
        for entry in range(num_corners):
            for corner in range(num_corners):
                digit = gray_codes.index(
                    rotate_left(corner ^ entry, dimensions - axis - 1)
                )
                inner_entry = gray_codes[(digit - 1) & ~1] if digit else 0
                odd_digit = (digit - 1) | 1
                inner_axis = (
                    (odd_digit ^ odd_digit + 1).bit_length() - 1 if digit else 0
                )
                next_axis = (axis + inner_axis + 1) % dimensions
                next_entry = entry ^ rotate_left(inner_entry, axis + 1)
                digits.append(digit)
                next_states.append(next_axis * num_corners + next_entry)
    return digits, next_states


def _quantile_cells(
    df: DataFrame, dimensions: Sequence[str], bits: int, intermediates: Intermediates
) -> list[Column]:
    """Return one expression per dimension that maps a value to its cell: its exact mid-rank scaled to the cell count."""
    values = {
        f"value_{axis}": (
            left(df[name], lit(_BOUNDARY_CHARACTERS))
            if isinstance(df.schema[name].dataType, StringType)
            else df[name]
        )
        for axis, name in enumerate(dimensions)
    }
    # A grouping id has a zero bit only for the grouped column, so sorting by it orders the rows by dimension.
    grouped = df.select(
        *(value.alias(name) for name, value in values.items())
    ).groupingSets([[name] for name in values], *values)
    counts = intermediates.materialize(
        grouped.agg(grouping_id().alias("dimension"), count("*").alias("rows"))
    )
    ordered = intermediates.materialize(
        _range_partition(counts, ["dimension", *values])
    )

    partition_offset, total = _partition_offsets(ordered, F.sum("rows"))
    running_total = F.sum("rows").over(Window.partitionBy("slice").orderBy("serial"))
    mid_rank = (partition_offset + running_total - col("rows") / 2) / max(
        total // len(dimensions), 1
    )
    cell_mins = ordered.withColumn("cell", floor(mid_rank * (1 << bits))).groupBy(
        "cell"
    )
    cell_mins = (
        cell_mins.agg(*(F.min(name).alias(name) for name in values))
        .orderBy("cell")
        .collect()
    )
    return [
        _find_cell(
            value,
            [
                (row[name], row.cell % (1 << bits))
                for row in cell_mins
                if row[name] is not None
            ],
            bits,
        )
        for name, value in values.items()
    ]


def _find_cell(
    value: Column, boundaries: list[tuple[object, int]], bits: int
) -> Column:
    """Binary search for the last boundary <= ``value`` and return its cell. Null maps to cell 0."""
    if not boundaries:
        return lit(0).cast("bigint")
    lower_bounds, cells = zip(*boundaries)
    lower_bounds, strides = lit(list(lower_bounds)), lit(
        [1 << bit for bit in reversed(range(bits))]
    )

    def advance(index: Column, stride: Column) -> Column:
        return when(
            get(lower_bounds, index + stride) <= value, index + stride
        ).otherwise(index)

    return when(value.isNull(), 0).otherwise(
        integer_array(cells)[aggregate(strides, lit(0), advance)]
    )


def _range_partition(df: DataFrame, sort_cols: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort, adding the partition id (``slice``) and an increasing row id (``serial``).

    Materialize the result before using it more than once.
    """
    partitioned = range_partition_and_sort(
        df, sort_cols, get_shuffle_partitions(df.sparkSession)
    )
    return partitioned.withColumns(
        {"slice": spark_partition_id(), "serial": monotonically_increasing_id()}
    )


def _partition_offsets(partitioned: DataFrame, agg_expr: Column) -> tuple[Column, int]:
    """Return the sum of ``agg_expr`` over the partitions preceding each row's partition, and the grand total.

    Only one value per partition is collected to the driver.
    """
    totals = dict(partitioned.groupBy("slice").agg(agg_expr).collect())
    offsets = list(
        accumulate(
            (totals.get(i, 0) for i in range(max(totals, default=0) + 1)), initial=0
        )
    )
    return integer_array(offsets)[col("slice")], offsets[-1]
