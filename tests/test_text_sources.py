"""Tests for CSV parsing and for reading and writing text and count files."""

from itertools import product

import pytest

from sparkmarts.sources.csv import CsvFormat
from sparkmarts.sources.text import (
    read_counts,
    read_lines,
    read_numbered_lines,
    write_counts,
    write_lines,
)
from tests.building import make_df
from tests.comparing import rows


def reference_split(line):
    """Split a CSV line into fields one character at a time, or return None if its quoting is malformed."""
    fields, state = [""], "start"
    for char in line:
        if state == "escaped" or (state == "closed" and char == '"'):
            fields[-1], state = fields[-1] + char, "quoted"
        elif state == "quoted":
            state = {"\\": "escaped", '"': "closed"}.get(char, "quoted")
            fields[-1] += char if state == "quoted" else ""
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif state == "start" and char == '"':
            state = "quoted"
        elif state == "closed" or char == '"':
            return None
        else:
            fields[-1], state = fields[-1] + char, "bare"
    return None if state in ("quoted", "escaped") else fields


def parse_csv_lines(spark, csv_format, *lines):
    lines_df = make_df(
        spark, {"source": "string", "line": "string"}, [(line, line) for line in lines]
    )
    return {source: fields for source, *fields in rows(csv_format.parse(lines_df))}


def test_csv_parser_matches_reference_for_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(8)
        for chars in product('a,"\\', repeat=length)
    ]
    reference_fields = {line: reference_split(line) for line in lines if line}
    expected = {
        line: [*fields, "", ""][:3]
        for line, fields in reference_fields.items()
        if fields
    }
    assert parse_csv_lines(spark, CsvFormat(["x", "y", "z"]), *lines) == expected


def test_parses_custom_csv_dialects(spark):
    assert parse_csv_lines(
        spark, CsvFormat(["x", "y"], "|", "'", "^"), "'a|^'b'|c,d"
    ) == {"'a|^'b'|c,d": ["a|'b", "c,d"]}
    assert parse_csv_lines(spark, CsvFormat(["x"], escape=None), '"a\\""b\\"') == {
        '"a\\""b\\"': ['a\\"b\\']
    }
    unquoted_format = CsvFormat(["x", "y"], quote=None, exact_width=True)
    assert parse_csv_lines(spark, unquoted_format, '"a,b"', "a", "a,b,", ",") == {
        '"a,b"': ['"a', 'b"'],
        ",": ["", ""],
    }


def test_parses_multi_megabyte_line(spark):
    line = '"' + 'ab""\\"' * 400_000 + '"' + ",x" * 100_000
    assert parse_csv_lines(spark, CsvFormat(["x", "y"]), line) == {
        line: ['ab""' * 400_000, "x"]
    }


def test_missing_input_error_includes_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        CsvFormat(["x"]).read(spark, str(tmp_path / "nowhere"))


def test_count_files_are_unquoted_sorted_and_round_trip(spark, tmp_path, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    counts = [
        (key, len(key))
        for key in ('"q"', "back\\", "a\tb", "Z", "🜁", "ｚ", "", "é", "a", "b")
    ]
    write_counts(
        make_df(spark, {"word": "string", "cnt": "bigint"}, counts), str(tmp_path)
    )
    parts = sorted(tmp_path.glob("part-*"))
    assert len(parts) > 1
    assert "".join(part.read_text("utf-8") for part in parts) == "".join(
        f"{key}\t{n}\n" for key, n in sorted(counts)
    )
    assert sorted(rows(read_counts(spark, str(tmp_path)))) == sorted(counts)


def test_count_keys_preserve_leading_byte_order_mark(spark, tmp_path):
    counts = [("\ufeffa", 1), ("\ufeffb", 2)]
    write_counts(
        make_df(spark, {"word": "string", "cnt": "bigint"}, counts), str(tmp_path)
    )
    assert rows(read_counts(spark, str(tmp_path))) == counts
    [part] = tmp_path.glob("part-*")
    assert part.read_text("utf-8-sig") == "\ufeffa\t1\n\ufeffb\t2\n"


def test_write_lines_overwrites_existing_output(spark, tmp_path):
    write_lines(spark.range(5), "id", str(tmp_path))
    write_lines(spark.range(7, 8), "id", str(tmp_path))
    assert rows(read_lines(spark, str(tmp_path))) == [("7",)]


def test_numbered_lines_preserve_file_order_across_input_splits(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 1000)
    lines = [f"line {i}" for i in range(1000)]
    (tmp_path / "b.csv").write_text("\n".join(lines[300:]))
    (tmp_path / "a.csv").write_text("\n".join(lines[:300]))
    sorted_df = read_numbered_lines(spark, str(tmp_path)).orderBy("file_id", "line_no")
    assert [row.line for row in sorted_df.collect()] == lines
