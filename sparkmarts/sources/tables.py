"""Parquet tables in the session catalog.

Plain Parquet has no transactions, so overwriting a folder in place exposes partial writes to readers. Overwrites
therefore go to a new folder, ``<database>/<table>-<id>``, and become visible when a single catalog statement
updates the table or partition location. A job that fails before that statement leaves the table unchanged.

This module never deletes data. Tables are external, and each superseded folder gets a timestamped marker that
``retention`` uses to find it. Concurrent writes to a table are not supported.
"""

import json
import re
import time
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from sparkmarts.filesystem import Folder
from sparkmarts.sources.datasets import Dataset, build_schema_ddl
from sparkmarts.sources.layout import DEFAULT_LAYOUT, Layout
from sparkmarts.workspace import new_scratch_path, generate_sortable_id

# Table property that stores the layout, so that maintenance jobs can read it from the catalog.
LAYOUT_PROPERTY = "sparkmarts.layout"
# Marker prefix in superseded folders, followed by epoch microseconds. Readers skip names with a leading underscore.
SUPERSEDED_MARKER = "_superseded_"

# Paths of the table folders created by this process, keyed by folder name. Only these may ever be deleted.
PROCESS_OWNED_FOLDERS: dict[str, str] = {}


@dataclass(frozen=True)
class Database:
    """A catalog database. ``location`` applies only at creation and defaults to the session's warehouse."""

    spark: SparkSession
    name: str
    location: str | None = None

    def __post_init__(self) -> None:
        _require_identifier(self.name)

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> "Database":
        """Return a uniquely named database located in the shared scratch folder."""
        folder = new_scratch_path(spark, label)
        return cls(spark, folder.rsplit("/", 1)[1], folder)

    def create_if_absent(self) -> None:
        location_clause = (
            f" LOCATION {_quote_sql_string(Folder(self.spark, self.location).uri)}"
            if self.location
            else ""
        )
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.name}`{location_clause}")

    def folder(self) -> str:
        return unquote(self.spark.catalog.getDatabase(self.name).locationUri).rstrip(
            "/"
        )

    def table(self, name: str, layout: Layout = DEFAULT_LAYOUT) -> "Table":
        return Table(self, name, layout)

    def tables(self) -> list["Table"]:
        """List the database's tables sorted by name, excluding temporary views."""
        table_rows = self.spark.sql(f"SHOW TABLES IN `{self.name}`").collect()
        return [
            self.table(name)
            for name in sorted(
                row.tableName for row in table_rows if not row.isTemporary
            )
        ]


@dataclass(frozen=True)
class Table:
    """A reference to a catalog table, which may not exist yet, and the layout used to write to it."""

    database: Database
    name: str
    layout: Layout = DEFAULT_LAYOUT

    def __post_init__(self) -> None:
        _require_identifier(self.name)

    def __str__(self) -> str:
        return f"`{self.database.name}`.`{self.name}`"

    @classmethod
    def named(
        cls, spark: SparkSession, qualified_name: str, layout: Layout = DEFAULT_LAYOUT
    ) -> "Table":
        """Return a reference to ``database.table``, or to ``table`` in the current database."""
        database, _, name = qualified_name.rpartition(".")
        return cls(
            Database(spark, database or spark.catalog.currentDatabase()), name, layout
        )

    @classmethod
    def existing(cls, spark: SparkSession, qualified_name: str) -> "Table":
        """Look up an existing catalog table and restore the layout it was created with."""
        table = cls.named(spark, qualified_name)
        if not table.exists():
            raise ValueError(f"The catalog has no table {table}")
        if layout_json := table.get_property(LAYOUT_PROPERTY):
            return replace(table, layout=Layout.from_json(layout_json))
        if table._details().get("partition_columns"):
            raise ValueError(
                f"{table} is partitioned but records no layout that says how"
            )
        return table

    @property
    def spark(self) -> SparkSession:
        return self.database.spark

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(str(self))

    def read(self) -> DataFrame:
        """Read the table, with the partition column last."""
        return self.spark.table(str(self))

    def read_data(self) -> DataFrame:
        """Read the table without the partition column, matching the input schema for writes."""
        return self.read().drop(*self.layout.partition_columns)

    def touched_by(self, changes_df: DataFrame) -> tuple[DataFrame, list[int] | None]:
        """Return the existing rows and values of the partitions affected by ``changes_df``, for a partial rewrite.

        For an unpartitioned table, return all rows and None.
        """
        partitioning = self.layout.partitioning
        if not partitioning:
            return self.read(), None
        affected = [
            row[0]
            for row in partitioning.add_to(changes_df)
            .select(partitioning.column)
            .distinct()
            .collect()
        ]
        return (
            self.read()
            .filter(col(partitioning.column).isin(affected))
            .drop(partitioning.column),
            affected,
        )

    def refresh(self) -> None:
        """Invalidate the cached file listing after a write by a streaming query or another session."""
        self.spark.catalog.refreshTable(str(self))

    def get_property(self, name: str) -> str | None:
        return self._details().get("table_properties", {}).get(name)

    def set_property(self, name: str, value: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self} SET TBLPROPERTIES ({_quote_sql_string(name)} = {_quote_sql_string(value)})"
        )

    def location(self) -> str:
        """Return the table's root location. For a partitioned table, it holds only partitions created by appends."""
        return self._details()["location"]

    def folders(self) -> dict[int, str]:
        """Map each partition value to its location. An unpartitioned table is partition 0."""
        if not self.layout.partitioning and "partition_columns" not in (
            details := self._details()
        ):
            return {0: details["location"]}
        session_state = self.spark._jsparkSession.sessionState()
        identifier = session_state.sqlParser().parseTableIdentifier(str(self))
        no_filter = self.spark._jvm.scala.Option.empty()
        partition_iter = (
            session_state.catalog().listPartitions(identifier, no_filter).iterator()
        )
        folders = {}
        while partition_iter.hasNext():
            partition = partition_iter.next()
            folders[int(partition.spec().head()._2())] = unquote(
                partition.location().toString()
            )
        return folders

    def partitions(self) -> set[int]:
        return set(self.folders())

    def create_if_absent(self, schema: str) -> None:
        """Create an empty table and its database if missing. The ``schema`` DDL may include ``DEFAULT`` clauses."""
        if not self.exists():
            self.database.create_if_absent()
            self._declare(schema, self._new_empty_folder())

    def drop(self) -> None:
        """Drop the table from the catalog if it exists, keeping its data files."""
        if self.exists():
            if layout_json := self.get_property(LAYOUT_PROPERTY):
                self._mark_superseded(
                    replace(self, layout=Layout.from_json(layout_json))
                    .folders()
                    .values()
                )
            self.spark.sql(f"DROP TABLE {self}")

    def recreate(self, schema: str) -> None:
        """Drop the table if it exists and recreate it empty."""
        self.drop()
        self.create_if_absent(schema)

    def recreate_like(self, other: "Table") -> None:
        """Recreate the table with the columns and defaults of ``other``, keeping its own layout."""
        if str(self).lower() == str(other).lower():
            raise ValueError(f"{self} cannot be recreated from itself")
        self.recreate(other.read_data().schema.toDDL())

    def recreate_from(self, df: DataFrame, rows: int | None = None) -> None:
        """Recreate the table with the schema and rows of ``df``, which must not read from this table."""
        self.recreate(infer_ddl(df))
        self.append(df, rows)

    def create_once(self, df: DataFrame) -> bool:
        """Create the table from ``df`` and return True. If it already exists, leave it unchanged and return False."""
        if self.exists():
            return False
        self.overwrite(df)
        return True

    def append(self, df: DataFrame, rows: int | None = None) -> None:
        """Append rows, matching columns by name and using defaults for missing ones. Existing files are unchanged."""
        # Spark applies defaults only at insert time, too late for a layout that sorts or partitions by these columns.
        defaults = {
            field.name: expr(field.metadata.get("CURRENT_DEFAULT", "NULL")).cast(
                field.dataType
            )
            for field in self.read_data().schema
            if field.name.lower() not in map(str.lower, df.columns)
        }
        prepared_df = self.layout.arrange(df.withColumns(defaults), rows)
        # Streaming micro-batches use a separate session, which may have cached a stale table location.
        df.sparkSession.catalog.refreshTable(str(self))
        df.sparkSession.sql(
            f"INSERT INTO {self} BY NAME SELECT * FROM {{arranged}}",
            arranged=prepared_df,
        )
        self.refresh()

    def append_row(self, **values: Column | object) -> None:
        """Append one row of literal values or constant expressions."""
        row_df = self.spark.sql("SELECT 1").select(
            *(lit(value).alias(name) for name, value in values.items())
        )
        self.append(row_df, rows=1)

    def overwrite(
        self,
        df: DataFrame,
        partitions: Collection[int] | None = None,
        rows: int | None = None,
    ) -> str:
        """Overwrite the whole table, or only the given ``partitions``, with ``df``, which may read from this table.

        The table is created if it does not exist. The overwrite is atomic for an unpartitioned table, but only
        atomic per partition for a partitioned one. Returns the new folder.
        """
        return self.swap_in(self.layout.arrange(df, rows), partitions)

    def swap_in(
        self,
        prepared_df: DataFrame,
        partitions: Collection[int] | None = None,
        suffix: str = "",
    ) -> str:
        """Like :meth:`overwrite`, for a DataFrame that already has its partition column, distribution and sort order.

        ``suffix`` is appended to the new folder's name.
        """
        table_existed = self.exists()
        if table_existed:
            prepared_df = prepared_df.to(self.read().schema)
        else:
            self.database.create_if_absent()
        folder = self._new_folder(suffix)
        self.write_files(prepared_df, folder)
        new_folders = self._folders_in(folder)
        if partitions is not None and (
            unexpected_partitions := new_folders.keys() - set(partitions)
        ):
            raise ValueError(
                f"Rows for {self} fall outside the partitions to replace: {sorted(unexpected_partitions)}"
            )

        if not table_existed:
            self.attach(
                infer_ddl(prepared_df.drop(*self.layout.partition_columns)), folder
            )
        elif self.layout.partitioning:
            self._replace_partitions(
                self.partitions() if partitions is None else partitions, new_folders
            )
        else:
            self._mark_superseded([self.location()])
            self._set_root(folder)
        return folder

    def drop_partitions(self, partitions: Collection[int]) -> None:
        """Drop partitions from the catalog without reading or writing data files."""
        self._replace_partitions(partitions, {})

    def write_files(self, prepared_df: DataFrame, folder: str) -> None:
        """Write a DataFrame that already has its partition column to a new folder, in the table's format."""
        writer = prepared_df.write.options(**self.layout.writer_options())
        writer.parquet(folder, partitionBy=self.layout.partition_columns or None)

    def adopt(self, folder: str, prefix: str) -> None:
        """Append the files staged in ``folder`` by :meth:`write_files` by moving them. A retry moves any remaining."""
        staged = self._folders_in(folder)
        targets = self.folders()
        new_folders = {
            value: self._partition_folder(self.location(), value)
            for value in staged.keys() - targets.keys()
        }
        for target in new_folders.values():
            Folder(self.spark, target).create()
        self._add_partitions(new_folders)
        for value, source in staged.items():
            Folder(self.spark, source).move_data_files(
                Folder(self.spark, (targets | new_folders)[value]), prefix
            )
        self.refresh()

    def attach(
        self, schema: str, root: str, partitions: Mapping[int, str] | None = None
    ) -> None:
        """Register a new table over the existing files in ``root`` and any ``partitions`` stored elsewhere."""
        self._declare(schema, root)
        if self.layout.partitioning:
            self._add_partitions({**self._folders_in(root), **(partitions or {})})

    def _details(self) -> dict:
        return json.loads(
            self.spark.sql(f"DESCRIBE TABLE EXTENDED {self} AS JSON").collect()[0][0]
        )

    def _new_folder(self, suffix: str = "") -> str:
        name = f"{self.name}-{generate_sortable_id()}{suffix}"
        PROCESS_OWNED_FOLDERS[name] = f"{self.database.folder()}/{name}"
        return PROCESS_OWNED_FOLDERS[name]

    def _new_empty_folder(self) -> str:
        folder = self._new_folder()
        Folder(self.spark, folder).create()
        return folder

    def _declare(self, schema: str, folder: str) -> None:
        clauses = [f"CREATE TABLE IF NOT EXISTS {self} ({schema}) USING parquet"]
        if options := self.layout.writer_options():
            clauses.append(
                f"OPTIONS ({', '.join(f'{_quote_sql_string(key)} = {_quote_sql_string(options[key])}' for key in options)})"
            )
        if self.layout.partitioning:
            clauses.append(f"PARTITIONED BY ({self.layout.partitioning.column} int)")
        clauses.append(f"LOCATION {_quote_sql_string(folder)}")
        clauses.append(
            f"TBLPROPERTIES ('{LAYOUT_PROPERTY}' = {_quote_sql_string(self.layout.to_json())})"
        )
        self.spark.sql(" ".join(clauses))

    def _set_root(self, folder: str) -> None:
        self.spark.sql(f"ALTER TABLE {self} SET LOCATION {_quote_sql_string(folder)}")

    def _partition_folder(self, parent: str, value: int | str) -> str:
        return f"{parent}/{self.layout.partitioning.column}={value}"

    def _folders_in(self, folder: str) -> dict[int, str]:
        if not self.layout.partitioning:
            return {0: folder}
        values = (
            name.partition("=")[2]
            for name in Folder(self.spark, folder).names()
            if "=" in name
        )
        return {int(value): self._partition_folder(folder, value) for value in values}

    def _partition_spec(self, value: int) -> str:
        return f"PARTITION ({self.layout.partitioning.column} = {value})"

    def _add_partitions(self, folders: Mapping[int, str]) -> None:
        if folders:
            clauses = (
                f"{self._partition_spec(value)} LOCATION {_quote_sql_string(folder)}"
                for value, folder in folders.items()
            )
            self.spark.sql(f"ALTER TABLE {self} ADD {' '.join(clauses)}")

    def _replace_partitions(
        self, partitions: Collection[int], new_folders: Mapping[int, str]
    ) -> None:
        old_folders = {
            value: folder
            for value, folder in self.folders().items()
            if value in partitions
        }
        if old_folders and self.location() in {
            folder.rpartition("/")[0] for folder in old_folders.values()
        }:
            # Appends create partitions under the root, so keeping it could make superseded files visible again.
            self._set_root(self._new_empty_folder())
        self._mark_superseded(old_folders.values())
        for value in sorted(old_folders.keys() & new_folders.keys()):
            self.spark.sql(
                f"ALTER TABLE {self} {self._partition_spec(value)} SET LOCATION {_quote_sql_string(new_folders[value])}"
            )
        self._add_partitions(
            {
                value: folder
                for value, folder in new_folders.items()
                if value not in old_folders
            }
        )
        if partitions_to_drop := sorted(old_folders.keys() - new_folders.keys()):
            self.spark.sql(
                f"ALTER TABLE {self} DROP "
                + ", ".join(map(self._partition_spec, partitions_to_drop))
            )

    def _mark_superseded(self, folders: Iterable[str]) -> None:
        """Mark folders as superseded just before the catalog update. Markers in still-active folders are ignored."""
        for folder in folders:
            Folder(
                self.spark, f"{folder}/{SUPERSEDED_MARKER}{time.time_ns() // 1000}"
            ).create()


def infer_ddl(df: DataFrame) -> str:
    """Return the schema of ``df`` as DDL, with all columns nullable."""
    return df.schema.toNullable().toDDL()


def build_ddl_with_defaults(columns: Mapping[str, str], **defaults: str) -> str:
    """Build the DDL for ``columns``, adding a ``DEFAULT`` SQL expression to each column named in ``defaults``."""
    columns_with_defaults = {
        name: f"{columns[name]} DEFAULT {expression}"
        for name, expression in defaults.items()
    }
    return build_schema_ddl({**columns, **columns_with_defaults})


def import_dataset(
    spark: SparkSession,
    data_dir: str,
    dataset: Dataset,
    layout: Layout = DEFAULT_LAYOUT,
) -> Table:
    """Load a full dataset into a table of the same name in a new scratch database."""
    table = Database.scratch(spark, dataset.name).table(dataset.name, layout)
    table.overwrite(dataset.read(spark, data_dir))
    return table


def _require_identifier(name: str) -> None:
    if not re.fullmatch(r"[A-Za-z0-9_]+", name):
        raise ValueError(
            f"{name!r} is not a valid name: use letters, digits and underscores"
        )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
