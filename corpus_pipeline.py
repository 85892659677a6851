"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages except the last preserve the input columns, regardless
of their names. Texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from sparkmarts.llm.datasets import (
    LANGUAGE_VOCABULARY,
    TOKENIZER,
    read_table,
    vocabulary_file,
)
from sparkmarts.llm.decontamination import decontaminate
from sparkmarts.llm.language import (
    filter_by_language,
    read_vocabulary,
    train_language_model,
)
from sparkmarts.llm.packing import pack_chunks
from sparkmarts.llm.simhash import drop_near_duplicates
from sparkmarts.llm.substrings import drop_repeated_passages
from sparkmarts.llm.tokens import tokenize_into_chunks
from sparkmarts.workspace import Intermediates, materialize


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, contain no letters, or have no language with a probability above 50%.

    The model is trained on documents with a ``lang`` label. Unlabeled and duplicate rows are classified like any
    other row. If no document has a ``lang`` label, no language can be identified and the result is empty.
    """
    return filter_by_language(
        docs,
        train_language_model(
            docs, read_vocabulary(vocabulary_file(LANGUAGE_VOCABULARY))
        ),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by SimHash similarity, keeping the row with the lowest id in each cluster.

    Duplicate rows share a cluster, as do all null and empty texts. Null ids sort last.
    """
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that also occur in a document with a lower id, and update ``n_chars``.

    Documents that become empty are dropped. Rows with the same id are not deduplicated against each other.
    Rows with a null id or a null or empty text pass through unchanged.
    """
    return drop_repeated_passages(docs, length_column="n_chars")


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words are covered by 13-grams from the benchmark in ``sf_dir``.

    Null and empty texts have no words and are kept. Duplicate rows are kept or dropped together, and ids are ignored.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 1,024-token sequence.

    A null or empty text becomes a single end token. Duplicate rows are packed separately, and null ids are preserved.
    """
    chunks = tokenize_into_chunks(docs, vocabulary_file(TOKENIZER))
    return pack_chunks(chunks).select(
        "doc_id",
        "piece",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("benchmark_decontamination", remove_benchmark_text),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared working directory."""
    *filters, (last_name, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with Intermediates(spark, "corpus") as intermediates:
        for _, stage in filters:
            docs = intermediates.materialize(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), last_name)
