"""Test that extra input columns do not affect results and are preserved unless an output column has the same name."""

import pytest

import corpus_pipeline
from sparkmarts.llm import queries
from sparkmarts.llm.datasets import read_table
from sparkmarts.llm.sharding import assign_hilbert_shards
from sparkmarts.llm.substrings import cut_duplicate_spans
from tests.comparing import assert_same_rows, rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    SCHEMAS,
    with_conflicting_columns,
)

QUERIES = [
    queries.packed_pieces,
    queries.benchmark_overlap,
    queries.url_verdicts,
    queries.repeated_passages,
    queries.document_licenses,
    queries.near_duplicate_documents,
    queries.document_shards,
    queries.page_texts,
    queries.document_languages,
    queries.near_duplicate_vectors,
]


@pytest.fixture(scope="module")
def wide_corpus(spark, odd_corpus, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("wide_corpus")
    for name in SCHEMAS:
        with_conflicting_columns(read_table(spark, odd_corpus, name)).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


@pytest.mark.parametrize("query", QUERIES)
def test_queries_ignore_extra_columns(spark, odd_corpus, wide_corpus, query):
    assert sorted(map(str, rows(query(spark, wide_corpus)))) == sorted(
        map(str, rows(query(spark, odd_corpus)))
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_extra_columns(spark, odd_corpus, wide_corpus, name, stage):
    base_df, wide_df = (
        stage(spark, read_table(spark, path, "documents"), path)
        for path in (odd_corpus, wide_corpus)
    )
    assert_same_rows(base_df, wide_df)
    if name != corpus_pipeline.STAGES[-1][0]:
        assert wide_df.dtypes == read_table(spark, wide_corpus, "documents").dtypes
        assert set(rows(wide_df.select(CONFLICTING_COLUMN_NAMES))) == {
            ("mine",) * len(CONFLICTING_COLUMN_NAMES)
        }


@pytest.mark.parametrize(
    "operator",
    [
        cut_duplicate_spans,
        lambda df: assign_hilbert_shards(
            df, ["lang", "n_chars"], 3, ["doc_id", "text"]
        ),
    ],
)
def test_operators_preserve_extra_columns_when_called_directly(
    spark, odd_corpus, wide_corpus, operator
):
    base_df, wide_df = (
        operator(read_table(spark, path, "documents"))
        for path in (odd_corpus, wide_corpus)
    )
    assert sorted(map(str, rows(wide_df.select(base_df.columns)))) == sorted(
        map(str, rows(base_df))
    )
    extra_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in base_df.columns
    ]
    assert set(rows(wide_df.select(extra_columns))) == {("mine",) * len(extra_columns)}
