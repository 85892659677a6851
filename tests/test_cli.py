"""Tests for the CLI, run in-process with the test Spark session."""

import pyarrow.parquet as pq
import pytest

from sparkmarts import cli
from sparkmarts.sources.datasets import INGEST_ROWS
from tests.awkward import DATASETS
from tests.building import make_arrow_table
from tests.comparing import assert_same_rows, rows
from tests.files import assert_fully_sorted


@pytest.fixture
def run(spark, capsys):
    """Provide a helper that runs a CLI command and returns its stdout."""

    def run_command(*args):
        cli.main([str(arg) for arg in args], spark)
        return capsys.readouterr().out

    return run_command


def test_queries_are_listed_shown_and_saved(spark, run, awkward_data, tmp_path):
    assert "copy_row_counts: The rows in each host's copy." in run("list").splitlines()
    assert "replica-b" in run("query", "copy_row_counts", awkward_data)
    run("query", "copy_row_counts", awkward_data, "--output", tmp_path / "out")
    assert ("replica-a", 5) in rows(spark.read.parquet(str(tmp_path / "out")))


def test_sql_queries_datasets_in_directory(run, awkward_data):
    assert "18446744073709551615" in run(
        "sql", "SELECT max(id) FROM persons", awkward_data
    )


def test_invalid_arguments_exit_with_error_message(run, tmp_path):
    with pytest.raises(SystemExit, match="no query 'nothing'"):
        run("query", "nothing", tmp_path)
    with pytest.raises(SystemExit, match="No input found"):
        run("count-words", tmp_path / "missing", tmp_path / "counts")


def test_word_count_and_lookup(run, tmp_path):
    (tmp_path / "story.txt").write_text("fog and fog")
    run("count-words", tmp_path / "story.txt", tmp_path / "counts")
    assert run("look-up", tmp_path / "counts", "fog", tmp_path / "answer") == "2\n"


def test_publish_and_merge_csv_files(spark, run, database, tmp_path):
    (tmp_path / "2025-01.csv").write_text("s1,Movie,Draft\n2025-01-02,1,1,1,1,5,AAA\n")
    (tmp_path / "2025-02.csv").write_text(
        "s1,Movie,Second draft\ns1,Movie,Final\n2025-01-02,1,1,1,1,6,AAA\n"
    )
    assert "Second draft" in run(
        "publish-catalog", tmp_path, database.name, "--preview"
    )
    run("merge-titles", tmp_path, f"{database.name}.titles")
    run("merge-prices", tmp_path, f"{database.name}.prices")
    assert rows(
        database.table("titles").read().filter("show_id = 's1'").select("title")
    ) == [("Final",)]
    assert rows(database.table("prices").read().select("volume")) == [(6,)]


def test_refresh_marts_and_quarantine_malformed_lines(run, database, tmp_path):
    (tmp_path / "1.csv").write_text('s1,Movie,First,,,,,2020\n"unclosed\n')
    with pytest.raises(SystemExit, match="no table"):
        run("refresh-catalog", tmp_path, database.name)
    run("merge-titles", tmp_path, f"{database.name}.titles")
    (tmp_path / "2.csv").write_text("s2,Movie,Second,,,,,2020\n")
    for _ in range(2):
        assert "changed_cnt" in run(
            "refresh-catalog", tmp_path / "2.csv", database.name
        )
        assert rows(database.table("titles_by_type_and_release_year").read()) == [
            (2020, "Movie", 2)
        ]
        assert "bad_quotes" in run("load-checked", tmp_path, tmp_path, database.name)
        assert database.table("quarantine").read().count() == 4


def test_expire_months_and_list_superseded_files(spark, run, database, tmp_path):
    raw_table = f"{database.name}.raw"
    run(
        "generate",
        raw_table,
        "--kind",
        "metrics",
        "--rows",
        500,
        "--month-of",
        "dt_val",
        "--as-of",
        "2025-12-14",
    )
    assert (
        run(
            "expire-metrics",
            raw_table,
            f"{database.name}.history",
            "--keep-from",
            202512,
        )
        == "202510 202511\n"
    )
    assert "inactive_bytes" in run("superseded", raw_table)
    run("superseded", raw_table, "--output", tmp_path / "list")
    assert spark.read.parquet(str(tmp_path / "list")).count() == 2


def test_generate_and_rewrite_tables(spark, run, database):
    base, reclustered, recompressed = (
        f"{database.name}.{name}" for name in ("base", "opt", "codec")
    )
    run("generate", base, "--kind", "metrics", "--rows", 500, "--month-of", "dt_val")
    run("recluster", base, reclustered, "--sort-by", "str_val", "int_val")
    assert "saved_pct" in run(
        "recompress", reclustered, recompressed, "--level", 3, "--delta", "int_val"
    )
    run("compact", recompressed)
    assert "DELTA_BINARY_PACKED" in run("inspect", recompressed)
    assert_same_rows(spark.table(recompressed), spark.table(base))
    assert_fully_sorted(spark.table(recompressed), "str_val", "int_val")


def test_ingest_drains_inbox(run, database, tmp_path):
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        make_arrow_table(INGEST_ROWS.columns, DATASETS["ingest_rows"]),
        tmp_path / "inbox" / "1.parquet",
    )
    options = [
        "--mode",
        "buffered",
        "--flush-bytes",
        1000,
        "--flush-seconds",
        1,
        "--drain",
    ]
    run(
        "ingest",
        tmp_path / "inbox",
        f"{database.name}.feed",
        tmp_path / "checkpoint",
        *options,
    )
    assert database.table("feed").read().count() == len(DATASETS["ingest_rows"])
