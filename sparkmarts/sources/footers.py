"""Load Parquet footer metadata into a DataFrame. Footers are read and parsed on the executors."""

import json
import re
import sys
from collections.abc import Iterator, Mapping
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from sparkmarts.filesystem import count_input_files, list_input_files
from sparkmarts.operators.aggregates import union_with_labels

# Pickle this module by value so that the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILES_PER_TASK = 64
# A JSON object mapping Spark folder URIs to PyArrow URIs, which may include options:
# {"viewfs://lake/marts": "s3://bucket/marts?region=eu-west-1"}
MOUNTS_SETTING = "spark.sparkmarts.footers.mounts"

# Column chunk metadata. Min/max statistics are strings, or null if the writer did not record them.
_COLUMN_CHUNK_TYPE = pa.struct(
    {
        "column_name": pa.string(),
        "data_type": pa.string(),
        "values_cnt": pa.int64(),
        "codec": pa.string(),
        "encodings": pa.list_(pa.string()),
        "compressed_bytes": pa.int64(),
        "uncompressed_bytes": pa.int64(),
        "least": pa.string(),
        "greatest": pa.string(),
    }
)
_ROW_GROUP_TYPE = pa.struct(
    {
        "rows_cnt": pa.int64(),
        "compressed_bytes": pa.int64(),
        "chunks": pa.list_(_COLUMN_CHUNK_TYPE),
    }
)
_FILE_SCHEMA = pa.schema(
    {
        "table_name": pa.string(),
        "path": pa.string(),
        "rows_cnt": pa.int64(),
        "compressed_bytes": pa.int64(),
        "uncompressed_bytes": pa.int64(),
        "footer_bytes": pa.int64(),
        "blocks": pa.list_(_ROW_GROUP_TYPE),
    }
)


def read_footers(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per data file of each table, with row groups in ``blocks`` and their column chunks in ``chunks``.

    A table with no files yields a single row in which every column except ``table_name`` is null.

    PyArrow reads only the footers, never the data pages. If it cannot open a file, the job fails with an explanatory
    error. Use ``MOUNTS_SETTING`` to map the file's folder to a URI that PyArrow can access.
    """
    spark = next(iter(tables.values())).sparkSession
    file_counts = {name: count_input_files(df) for name, df in tables.items()}
    null_path_df = spark.sql("SELECT CAST(NULL AS STRING) AS path")
    path_dfs = {
        name: list_input_files(df) if file_counts[name] else null_path_df
        for name, df in tables.items()
    }
    files_df = union_with_labels(path_dfs, "table_name")
    describe = partial(
        _describe_files, json.loads(spark.conf.get(MOUNTS_SETTING, "{}"))
    )
    return files_df.coalesce(
        sum(file_counts.values()) // FILES_PER_TASK + 1
    ).mapInArrow(describe, from_arrow_schema(_FILE_SCHEMA))


def _describe_files(
    mounts: Mapping[str, str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file in batch.to_pylist():
            file_metadata = (
                file | _describe_footer(_read_footer(file["path"], mounts))
                if file["path"]
                else file
            )
            yield pa.RecordBatch.from_pylist([file_metadata], _FILE_SCHEMA)


def _read_footer(uri: str, mounts: Mapping[str, str]) -> pq.FileMetaData:
    mount = max(filter(uri.startswith, mounts), key=len, default=uri)
    try:
        filesystem, path = pyarrow.fs.FileSystem.from_uri(
            re.sub(r"^s3[an]:", "s3:", mounts.get(mount, uri))
        )
        file = filesystem.open_input_file(path + unquote(uri.removeprefix(mount)))
    except (OSError, pa.ArrowException) as error:
        raise OSError(
            f"PyArrow cannot open {uri}; map its folder to a URI that it can in {MOUNTS_SETTING}"
        ) from error
    with file:
        return pq.read_metadata(file)


def _describe_footer(footer: pq.FileMetaData) -> dict:
    column_types = {
        field.name: from_arrow_type(
            field.type, prefer_timestamp_ntz=True
        ).simpleString()
        for field in footer.schema.to_arrow_schema()
    }
    row_groups = [
        _describe_row_group(footer.row_group(index), column_types)
        for index in range(footer.num_row_groups)
    ]
    return {
        "rows_cnt": footer.num_rows,
        "compressed_bytes": sum(
            row_group["compressed_bytes"] for row_group in row_groups
        ),
        "uncompressed_bytes": sum(
            chunk["uncompressed_bytes"]
            for row_group in row_groups
            for chunk in row_group["chunks"]
        ),
        "footer_bytes": footer.serialized_size,
        "blocks": row_groups,
    }


def _describe_row_group(
    row_group: pq.RowGroupMetaData, column_types: Mapping[str, str]
) -> dict:
    chunks = [
        _describe_column_chunk(row_group.column(index), column_types)
        for index in range(row_group.num_columns)
    ]
    compressed_bytes = sum(chunk["compressed_bytes"] for chunk in chunks)
    return {
        "rows_cnt": row_group.num_rows,
        "compressed_bytes": compressed_bytes,
        "chunks": chunks,
    }


def _describe_column_chunk(
    chunk: pq.ColumnChunkMetaData, column_types: Mapping[str, str]
) -> dict:
    statistics = chunk.statistics
    has_min_max = statistics is not None and statistics.has_min_max
    return {
        "column_name": chunk.path_in_schema,
        "data_type": column_types.get(chunk.path_in_schema),
        "values_cnt": chunk.num_values,
        "codec": chunk.compression,
        "encodings": chunk.encodings,
        "compressed_bytes": chunk.total_compressed_size,
        "uncompressed_bytes": chunk.total_uncompressed_size,
        "least": str(statistics.min) if has_min_max else None,
        "greatest": str(statistics.max) if has_min_max else None,
    }
