"""The command line: one subcommand per job, and ``query`` for the ready-made queries."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

import sparkmarts
from sparkmarts.plans.catalog.jobs import (
    upsert_titles,
    publish_catalog,
    refresh_catalog,
)
from sparkmarts.plans.deliveries import quarantine
from sparkmarts.plans.metrics import history
from sparkmarts.plans.prices.jobs import (
    HISTORY_LAYOUT,
    upsert_corrections,
    publish_prices,
)
from sparkmarts.plans.publishing import PREVIEW_ROWS
from sparkmarts.plans.storage import reports
from sparkmarts.plans.words.jobs import publish_lookups, publish_word_counts
from sparkmarts.session import build_session
from sparkmarts.sources import maintenance, retention, synthetic
from sparkmarts.sources.datasets import AS_OF, register_views
from sparkmarts.sources.layout import Compression, Layout, Partitioning
from sparkmarts.sources.tables import Database, Table
from sparkmarts.sources.text import read_numbered_lines
from sparkmarts.streaming import ingest
from sparkmarts.streaming.sinks import await_all
from sparkmarts.streaming.sources import Inbox
from sparkmarts.study.run import run_study

QueryFunction = Callable[[SparkSession, str], DataFrame]

SHOW_TRUNCATE_CHARS = 40

GENERATORS = {
    "metrics": synthetic.random_metrics,
    "persons": synthetic.random_persons,
    "feed": lambda spark, n, seed, as_of: synthetic.generate_random_rows(
        spark, synthetic.PAYLOAD_KINDS, n, seed, as_of
    ),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one subcommand. A missing input or a bad argument ends it with a message and no traceback."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(sparkmarts.__name__).setLevel(logging.INFO)
    try:
        args.run(spark or build_session(args.master, dict(args.conf)), args)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        raise SystemExit(f"sparkmarts {args.command}: {error}") from error


def discover_queries() -> dict[str, QueryFunction]:
    """Every function of the form ``(spark, data_dir) -> DataFrame`` in a ``queries`` or ``extracts`` module."""
    found = {}
    for package in (sparkmarts.plans, sparkmarts.streaming, sparkmarts.study):
        names = (
            module.name
            for module in pkgutil.walk_packages(
                package.__path__, f"{package.__name__}."
            )
        )
        for module in (
            name for name in names if name.endswith((".queries", ".extracts"))
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module), inspect.isfunction
            ):
                is_own = function.__module__ == module and not name.startswith("_")
                if (
                    is_own
                    and inspect.signature(function).return_annotation is DataFrame
                ):
                    found[name] = function
    return found


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a data folder; show its first rows, or save all of them."""
    queries = discover_queries()
    if args.name not in queries:
        raise ValueError(f"there is no query {args.name!r}; see 'sparkmarts list'")
    _show_or_save(queries[args.name](spark, args.data_dir), args.output)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a Spark SQL statement over the catalog's tables and the datasets of a data folder."""
    if args.data_dir:
        register_views(spark, args.data_dir)
    _show_or_save(spark.sql(args.statement), args.output)


def _count_words(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count the words of text files into sorted, tab-separated count files."""
    publish_word_counts(spark, args.text, args.counts)


def _look_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write one word's count from published count files to a one-line output."""
    print(publish_lookups(spark, args.counts, {args.word: args.output})[args.word])


def _publish_catalog(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load catalogue CSV files and publish the marts that are missing."""
    _publish_marts(publish_catalog, spark, args)


def _publish_prices(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load price CSV files and publish the marts that are missing."""
    _publish_marts(publish_prices, spark, args)


def _publish_marts(
    job: Callable[[str, Database], DataFrame],
    spark: SparkSession,
    args: argparse.Namespace,
) -> None:
    database = Database(spark, args.database, args.location)
    job(args.csv, database).show(truncate=False)
    for table in database.tables() if args.preview else []:
        print(table.name)
        table.read().show(PREVIEW_ROWS)


def _merge_titles(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert catalogue CSV files into a table by title id; later file names win."""
    upsert_titles(read_numbered_lines(spark, args.csv), Table.named(spark, args.table))


def _merge_prices(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert price CSV files into a table by company and day; later file names win."""
    upsert_corrections(
        read_numbered_lines(spark, args.csv),
        Table.named(spark, args.table, HISTORY_LAYOUT),
    )


def _refresh_catalog(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge catalogue CSV files into a database's table 'titles', replace its marts, and show what changed."""
    refresh_catalog(
        read_numbered_lines(spark, args.csv), Database(spark, args.database)
    ).show(truncate=False)


def _load_checked(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load catalogue and price CSV files, keep rejected lines in a quarantine table, and count them by reason."""
    paths = {quarantine.TITLES_FEED: args.titles, quarantine.PRICES_FEED: args.prices}
    deliveries = {
        feed: read_numbered_lines(spark, path) for feed, path in paths.items()
    }
    rejected = quarantine.load_checked(
        deliveries, Database(spark, args.database)
    ).read()
    rejected.groupBy("feed", "reason").count().orderBy("feed", "reason").show()


def _expire_metrics(spark: SparkSession, args: argparse.Namespace) -> None:
    """Summarize a metrics table's months before a given one into a history table, and drop them."""
    summarized = Table.named(spark, args.history, history.HISTORY_LAYOUT)
    print(
        *history.expire_months(
            Table.existing(spark, args.table), summarized, args.keep_from
        )
    )


def _generate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recreate a table with reproducible synthetic rows."""
    table = Table.named(spark, args.table, _layout_from_args(args))
    table.recreate_from(
        GENERATORS[args.kind](spark, args.rows, args.seed, args.as_of), args.rows
    )
    _show_size(table)


def _recluster(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite a table into another under new partitions or a new sort key."""
    target = Table.named(spark, args.target, _layout_from_args(args))
    maintenance.recluster(Table.existing(spark, args.source), target)
    _show_size(target)


def _recompress(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite a table into another with new compression, keeping its order."""
    source = Table.existing(spark, args.source)
    target = Table.named(
        spark,
        args.target,
        replace(source.layout, compression=_compression_from_args(args)),
    )
    maintenance.recompress(source, target)
    reports.compare_table_sizes(source.read(), target.read()).show()


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a table's small files."""
    table = Table.existing(spark, args.table)
    maintenance.compact(table)
    _show_size(table)


def _superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show a table's live and superseded files, rows and bytes; or save the list of the superseded files."""
    table = Table.existing(spark, args.table)
    listed = (
        retention.list_superseded_files(table, args.before)
        if args.output
        else retention.summarize_file_states([table])
    )
    _show_or_save(listed, args.output)


def _inspect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the size, column sizes and codecs of a table, or of a Parquet folder if the name has a slash."""
    stored = (
        spark.read.parquet(args.table)
        if "/" in args.table
        else Table.existing(spark, args.table).read_data()
    )
    reports.get_table_sizes({args.table: stored}).show(truncate=False)
    for report in (reports.column_sizes, reports.column_codecs):
        report(stored).show(len(stored.columns), truncate=False)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream the Parquet files that arrive in a folder into a monthly table."""
    table = Table.named(spark, args.table, ingest.INGEST_LAYOUT)
    buffer = ingest.Buffer(args.flush_seconds, args.flush_bytes)
    await_all(
        ingest.ingest_inbox(
            Inbox(spark, args.inbox),
            table,
            args.checkpoint,
            args.mode,
            args.drain,
            buffer,
        )
    )
    _show_size(table)


def _study(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the whole storage study on a data folder."""
    run_study(spark, args.data_dir, args.output, args.database, args.as_of).show()


def _show_or_save(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=SHOW_TRUNCATE_CHARS)


def _show_size(table: Table) -> None:
    reports.get_table_sizes({table.name: table.read()}).show(truncate=False)


def _compression_from_args(args: argparse.Namespace) -> Compression:
    return Compression(args.codec, args.level, tuple(args.delta))


def _layout_from_args(args: argparse.Namespace) -> Layout:
    partitioning = Partitioning.by_month(args.month_of) if args.month_of else None
    return Layout(tuple(args.sort_by), partitioning, _compression_from_args(args))


def _setting(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="sparkmarts", description=sparkmarts.__doc__.splitlines()[0]
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default spark-submit's choice, or all local cores",
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")
    commands.add_parser("list", help="List the ready-made queries.")

    def command(run: Callable, *positionals: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__[1:].replace("_", "-"),
            help=run.__doc__,
            description=run.__doc__,
        )
        added.set_defaults(run=run)
        for name in positionals:
            added.add_argument(name)
        return added

    sql = command(_sql, "statement")
    sql.add_argument("data_dir", nargs="?")
    for reader in (sql, command(_query, "name", "data_dir")):
        reader.add_argument("--output", help="new folder for the result, as Parquet")
    command(_count_words, "text", "counts")
    command(_look_up, "counts", "word", "output")
    for publish in (
        command(_publish_catalog, "csv", "database"),
        command(_publish_prices, "csv", "database"),
    ):
        publish.add_argument(
            "--location",
            help="where to create the database; by default in the warehouse",
        )
        publish.add_argument(
            "--preview", action="store_true", help="show a few rows of every table"
        )
    command(_merge_titles, "csv", "table")
    command(_merge_prices, "csv", "table")
    command(_refresh_catalog, "csv", "database")
    command(_load_checked, "titles", "prices", "database")
    command(_expire_metrics, "table", "history").add_argument(
        "--keep-from", type=int, required=True, metavar="YYYYMM"
    )

    generate = command(_generate, "table")
    generate.add_argument("--kind", choices=GENERATORS, required=True)
    generate.add_argument("--rows", type=int, required=True)
    generate.add_argument("--seed", type=int, default=synthetic.DEFAULT_SEED)
    generate.add_argument(
        "--as-of", type=datetime.fromisoformat, help="load time; by default the clock"
    )
    recluster = command(_recluster, "source", "target")
    recompress = command(_recompress, "source", "target")
    for writer in (generate, recluster):
        writer.add_argument("--sort-by", nargs="+", default=[], metavar="EXPRESSION")
        writer.add_argument(
            "--month-of", metavar="COLUMN", help="partition by the month of this column"
        )
    for writer in (generate, recluster, recompress):
        writer.add_argument(
            "--codec", default="zstd" if writer is recompress else "snappy"
        )
        writer.add_argument("--level", type=int, help="the codec's compression level")
        writer.add_argument(
            "--delta",
            nargs="+",
            default=[],
            metavar="COLUMN",
            help="columns to delta-encode",
        )
    command(_compact, "table")
    command(_inspect, "table")
    superseded = command(_superseded, "table")
    superseded.add_argument("--output", help="new folder for the list, as Parquet")
    superseded.add_argument(
        "--before",
        type=datetime.fromisoformat,
        help="list only files superseded before then",
    )

    stream = command(_ingest, "inbox", "table", "checkpoint")
    stream.add_argument("--mode", choices=ingest.MODES, default="direct")
    stream.add_argument(
        "--drain", action="store_true", help="stop once the waiting files are stored"
    )
    stream.add_argument(
        "--flush-seconds",
        type=int,
        default=ingest.Buffer.seconds,
        help="the buffer's interval",
    )
    stream.add_argument(
        "--flush-bytes", type=int, default=ingest.Buffer.size, help="the buffer's size"
    )
    study = command(_study, "data_dir")
    study.add_argument(
        "--output",
        help="where to make the run folder; by default in the shared working folder",
    )
    study.add_argument(
        "--database",
        help="where to recreate the tables; by default inside the run folder",
    )
    study.add_argument("--as-of", type=datetime.fromisoformat, default=AS_OF)
    return parser
