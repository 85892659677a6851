"""Working space in the folder that all executors share, as named by ``spark.checkpoint.dir``."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from sparkmarts.filesystem import Folder
from sparkmarts.session import is_local


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared directory. If none is configured, only local sessions fall back to a temporary directory."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can read and write"
        )
    temp_dir = tempfile.mkdtemp(prefix="sparkmarts-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    context.setCheckpointDir(temp_dir)
    return context.getCheckpointDir()


def generate_sortable_id() -> str:
    """Return a unique ID that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%d_%H%M%S_%f}_{uuid.uuid4().hex[:8]}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path in the shared directory."""
    return f"{get_shared_root(spark)}/sparkmarts/{label}_{generate_sortable_id()}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared directory and read it back.

    The result is computed once, has no lineage, survives executor loss, and gives the optimizer accurate size
    statistics.
    """
    return _write_and_read(
        df, new_scratch_path(df.sparkSession, label), df.sparkSession
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


class Intermediates:
    """Context manager for temporary tables, such as the intermediate results of an iterative algorithm."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        self._folder = new_scratch_path(spark, label)

    def __enter__(self) -> "Intermediates":
        return self

    def __exit__(self, *exc_info: object) -> None:
        Folder(self._spark, self._folder).remove()

    def materialize(
        self, df: DataFrame, reader: SparkSession | None = None
    ) -> DataFrame:
        """Like :func:`materialize`, but files are deleted on exit. Pass ``reader`` to read them in another session."""
        return _write_and_read(
            df, f"{self._folder}/{generate_sortable_id()}", reader or df.sparkSession
        )


def _write_and_read(df: DataFrame, path: str, reader: SparkSession) -> DataFrame:
    df.write.parquet(path, compression="zstd")
    return reader.read.schema(df.schema).parquet(path)
