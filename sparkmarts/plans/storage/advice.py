"""Recommend a sort key and codec by writing candidate layouts and comparing their scan costs."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from sparkmarts.plans.storage.reports import Filters, estimate_scan_costs
from sparkmarts.sources.layout import Compression, Layout
from sparkmarts.sources.maintenance import recompress
from sparkmarts.sources.retention import remove_own_superseded
from sparkmarts.sources.tables import Database, Table


def advise_layout(
    candidates: Sequence[Table], filters: Filters, columns: Sequence[str]
) -> DataFrame:
    """Rank a table's candidate layouts by the total bytes of ``columns`` scanned across all ``filters``.

    Ties go to the smaller table. Rows scanned are also reported per filter, since a sort key that helps one filter
    often hurts another. The ``recommended`` candidate is already written and can be used as is.
    """
    tables = {table.name: table for table in candidates}
    costs_df = estimate_scan_costs(
        {name: table.read() for name, table in tables.items()}, filters, columns
    )
    totals_df = costs_df.groupBy(col("layout").alias("table_name")).agg(
        F.max("bytes_total").alias("stored_bytes"),
        F.sum("bytes_to_read").alias("bytes_to_read"),
        *(
            F.sum(when(col("q") == q, col("rows_to_read"))).alias(f"{q}_rows_to_read")
            for q in filters
        ),
    )
    ranked_rows = sorted(
        totals_df.collect(),
        key=lambda row: (row.bytes_to_read, row.stored_bytes, row.table_name),
    )
    recommendations = [
        {
            "place": rank,
            "recommended": rank == 1,
            "sort_key": ", ".join(tables[row.table_name].layout.sort_by),
            "compression": str(tables[row.table_name].layout.compression),
            **row.asDict(),
        }
        for rank, row in enumerate(ranked_rows, start=1)
    ]
    return costs_df.sparkSession.createDataFrame(pa.Table.from_pylist(recommendations))


def drop_rejected_candidates(
    candidates: Sequence[Table], recommendations_df: DataFrame
) -> None:
    """Drop the candidates that were not recommended, and delete the files that this process wrote for them."""
    recommended_name = recommendations_df.filter("recommended").first().table_name
    for table in candidates:
        if table.name != recommended_name:
            table.drop()
            remove_own_superseded(table, datetime.now(UTC))


def write_candidates(
    df: DataFrame,
    layouts: Sequence[Layout],
    compressions: Sequence[Compression],
    database: Database,
) -> list[Table]:
    """Write ``df`` with every combination of layout and compression, sorting once per layout and recompressing."""
    candidates, row_count = [], df.count()
    for layout_index, layout in enumerate(layouts, start=1):
        source, *targets = (
            database.table(
                f"order_{layout_index}_codec_{codec_index}",
                replace(layout, compression=compression),
            )
            for codec_index, compression in enumerate(compressions, start=1)
        )
        source.overwrite(df, rows=row_count)
        for target in targets:
            recompress(source, target)
        candidates += [source, *targets]
    return candidates
