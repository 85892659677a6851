"""Helpers for building small DataFrames and data directories from Python rows."""

from collections.abc import Iterable, Mapping
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from sparkmarts.sources.datasets import ALL_DATASETS, build_schema_ddl

_ARROW_TYPES = {
    "string": pa.string(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,4)": pa.decimal128(18, 4),
    "decimal(20,0)": pa.decimal128(20, 0),
}


def make_arrow_table(
    column_types: Mapping[str, str], rows: Iterable[tuple]
) -> pa.Table:
    """Build an Arrow table from rows. Decimals may be given as numbers or strings."""
    columns = list(zip(*rows)) or [()] * len(column_types)
    arrays = {}
    for (name, data_type), column in zip(column_types.items(), columns, strict=True):
        if data_type.startswith("decimal"):
            column = [
                None if value is None else Decimal(str(value)) for value in column
            ]
        arrays[name] = pa.array(column, _ARROW_TYPES[data_type])
    return pa.table(arrays)


def make_df(
    spark: SparkSession, column_types: Mapping[str, str], rows: Iterable[tuple]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(column_types, rows), build_schema_ddl(column_types)
    )


def write_data_folder(data_dir: Path, **rows_by_dataset: Iterable[tuple]) -> str:
    """Write one Parquet file per dataset and return the directory path. Omitted datasets are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for dataset in ALL_DATASETS:
        table = make_arrow_table(dataset.columns, rows_by_dataset.get(dataset.name, []))
        pq.write_table(table, data_dir / f"{dataset.name}.parquet")
    return str(data_dir)
