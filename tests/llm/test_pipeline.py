"""Test each pipeline stage against a reference implementation run on that stage's input."""

from collections import Counter

import corpus_pipeline
from sparkmarts.llm.datasets import read_table
from sparkmarts.workspace import materialize
from tests.comparing import assert_same_rows, rows
from tests.llm import by_hand
from tests.llm.corpora import read_rows
from tests.llm.test_packing import validate_and_count_sequences, reference_pieces


def test_each_stage_matches_reference(spark, corpus):
    stage_dfs = [read_table(spark, corpus, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus), name))
    packed_df = stage_dfs.pop()
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs)
    raw, lang_filtered, deduped, span_deduped, decontaminated = (
        rows(df.select("doc_id", "text")) for df in stage_dfs
    )

    docs_with_letters = Counter(
        row for row in raw if any(map(str.isalpha, row[1] or ""))
    )
    assert (
        Counter(lang_filtered) <= docs_with_letters
        and len(lang_filtered) >= 0.99 * docs_with_letters.total()
    )

    fingerprints = [by_hand.simhash(text) for _, text in lang_filtered]
    groups, _ = by_hand.find_connected_components(
        fingerprints, lambda left, right: (left ^ right).bit_count() <= 4
    )
    min_ids = Counter(
        by_hand.get_min_id([doc_id for doc_id, _ in lang_filtered], group)
        for group in set(groups)
    )
    assert Counter(doc_id for doc_id, _ in deduped) == min_ids and set(deduped) <= set(
        lang_filtered
    )

    expected_words = Counter(
        (doc_id, *words)
        for (doc_id, _), words in zip(deduped, by_hand.deduplicate_words(deduped))
        if words
    )
    assert (
        Counter((doc_id, *by_hand.spaced_words(text)) for doc_id, text in span_deduped)
        == expected_words
    )
    assert all(
        len(text) == length
        for text, length in rows(stage_dfs[3].select("text", "n_chars"))
    )

    hits = by_hand.find_benchmark_matches(
        [text for _, text in span_deduped], read_rows(corpus, "benchmark")
    )
    overlap_ratios = [
        len(hit) and len(hit) / len(by_hand.alphanumeric_words(text))
        for (_, text), (hit, _) in zip(span_deduped, hits)
    ]
    assert Counter(decontaminated) == Counter(
        row for row, ratio in zip(span_deduped, overlap_ratios) if ratio < 1 / 20
    )

    assert Counter(
        rows(packed_df.select("doc_id", "piece", "start", "length", "ids_crc32"))
    ) == reference_pieces(decontaminated)
    assert validate_and_count_sequences(packed_df) <= packed_df.count()
    assert_same_rows(packed_df, corpus_pipeline.run(spark, corpus))
