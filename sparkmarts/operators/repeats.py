"""Streaming deduplication that avoids shuffling every duplicate of a row to a single task."""

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import sha2, struct, to_json, unhex

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FULL_PRECISION_FORMATS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch of a streaming DataFrame before a ``distinct``.

    Non-streaming DataFrames are returned unchanged, since Spark already deduplicates them map-side before the shuffle.
    """
    return df.mapInArrow(_distinct_per_batch, df.schema) if df.isStreaming else df


def distinct_by_digest(df: DataFrame) -> DataFrame:
    """Deduplicate a stream of wide rows, keeping only each row's SHA-256 digest in the state store."""
    digest = unhex(sha2(to_json(struct(*df.columns), _FULL_PRECISION_FORMATS), 256))
    return (
        deduplicate_within_batches(df)
        .withColumn("_digest", digest)
        .dropDuplicates(["_digest"])
        .drop("_digest")
    )


def _distinct_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()
