"""Synthetic corpus tables and helpers for writing them to a data directory."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.comparing import arrow_to_rows

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    ),
}

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """anchor block cell cells component component_id contaminated copies count curve_index dice end
fingerprint first found guess hash held_out hit_spans home host ids item_ids kept key lang_pred leader length license
licenses links more n_hit n_links n_removed n_words node number offset part passage path piece place row rows rule salt
score sequence_id serial shard size slice slot spans start text_key tile usable vector verdict word words""".split()


def make_distinct_words(prefix: str, count: int, start: int = 0) -> str:
    """Return a string of ``count`` distinct, space-separated words."""
    return " ".join(f"{prefix}{i}" for i in range(start, start + count))


def random_text(rng: random.Random, count: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(count))


_PASSAGE = make_distinct_words("shared", 70)
_LONG_TEXT = random_text(random.Random(1), 60_000)
_EDGE_CASE_TEXTS = [
    (1, f"The start. {_PASSAGE} The end.", "en"),
    (2, None, "en"),
    (3, "", "en"),
    (4, " \t\n\v\f\r ", None),
    (5, "1234 5678 !?", "de"),
    (6, f"Ärger über Öl İ K 😀 日本語 \0 {_PASSAGE}\r\n\r\n", "de"),
    (6, f"Ärger über Öl İ K 😀 日本語 \0 {_PASSAGE}\r\n\r\n", "de"),
    (6, "Another text under the same id.\nAll rights reserved.", "en"),
    (None, f"No id at all: {_PASSAGE}", "en"),
    (None, None, None),
    (-7, "Below zero,  two  spaces, it's <|endoftext|> and 'll\n\n 's", "en"),
    (8, _LONG_TEXT, "en"),
    (9, _LONG_TEXT.replace("w77 ", "changed "), "en"),
    (10, "x" * 20_000, "fr"),
    (11, "again " * 3000, "en"),
    (12, "AGAIN " * 40 + "again " * 60, "en"),
    (2**63 - 1, "Short item!", "fr"),
]
EDGE_CASE_TABLES = {
    "documents": [
        (doc_id, text, lang, None if lang is None else "web", text and len(text))
        for doc_id, text, lang in _EDGE_CASE_TEXTS
        if text
    ]
    + [
        (doc_id, text, lang, "web", None)
        for doc_id, text, lang in _EDGE_CASE_TEXTS
        if not text
    ],
    "benchmark": [
        (10, make_distinct_words("SHARED", 20, 5)),
        (9, make_distinct_words("shared", 13, 50).replace(" ", ", ")),
        (9, "short-item"),
        (3, "again " * 30),
        (3, "again " * 30),
        (None, "two spaces"),
        (4, None),
        (5, "?!"),
    ],
    "pages": [
        (1, "https://WWW.Example.COM/en/a?b#c", "<p>One, two.</p>"),
        (1, "https://WWW.Example.COM/en/a?b#c", "<p>One, two.</p>"),
        (2, None, None),
        (None, "no scheme/en/", ""),
        (3, "http://a.net/es/" + "x" * 100_000, "<div>" * 5000 + "deep"),
    ],
    "embeddings": [
        (1, [1.0, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (2, [2.0, 0.1], None),
        (None, [1.0, -0.0], 2),
        (3, None, 1),
        (4, [], 1),
        (5, [0.0, 0.0], 1),
        (6, [0.0, 0.0], 1),
        (7, [1.0, None], 1),
        (8, [1.0, float("nan")], 1),
        (9, [float("inf"), 0.0], 1),
        (10, [1.0, 0.0, 0.0], 1),
        (11, [3e38, 3e38], 1),
        (12, [1e-44, 1e-44], 1),
    ],
}


def table(name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the named schema. Missing trailing columns are filled with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name].names, row)) for row in rows], SCHEMAS[name]
    )


def make_corpus_df(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(table(name, rows))


def write_corpus(data_dir: Path, **rows_by_table: Iterable[tuple]) -> str:
    """Write one Parquet file per table and return the directory path. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            table(name, rows_by_table.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    return arrow_to_rows(
        pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns) or None)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names or types could break an operator."""
    edge_case_columns = {"a.b": lit("mine"), "TEXT_": create_map(lit(1), lit(2))}
    return df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("mine")) | edge_case_columns
    )
