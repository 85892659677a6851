"""Helpers for inspecting a table's Parquet files directly, without Spark."""

from itertools import pairwise
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.comparing import arrow_to_rows


def local_path(uri: str) -> Path:
    return Path(unquote(urlparse(uri).path))


def list_input_files(df: DataFrame) -> list[Path]:
    return sorted(local_path(uri) for uri in df.inputFiles())


def read_parquet_rows(file: Path, *columns: str) -> list[tuple]:
    return arrow_to_rows(pq.ParquetFile(file).read(list(columns)))


def get_column_chunks(df: DataFrame) -> list[pq.ColumnChunkMetaData]:
    footers = [pq.read_metadata(file) for file in list_input_files(df)]
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    return [
        row_group.column(i)
        for row_group in row_groups
        for i in range(row_group.num_columns)
    ]


def assert_fully_sorted(df: DataFrame, *columns: str) -> None:
    """Assert that each file is sorted ascending and file key ranges within a directory overlap only at boundaries."""
    key_ranges_by_dir = {}
    for file in list_input_files(df):
        keys = read_parquet_rows(file, *columns)
        assert keys == sorted(keys)
        if keys:
            key_ranges_by_dir.setdefault(file.parent, []).append((keys[0], keys[-1]))
    for key_ranges in key_ranges_by_dir.values():
        assert all(
            previous[1] <= current[0]
            for previous, current in pairwise(sorted(key_ranges))
        )
