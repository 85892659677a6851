"""Predefined queries that run each operator on a full table in a data directory, replacing large outputs with hashes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    concat_ws,
    crc32,
    inline,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    split,
    struct,
)

from sparkmarts.llm.datasets import (
    LANGUAGE_VOCABULARY,
    TOKENIZER,
    read_table,
    vocabulary_file,
)
from sparkmarts.llm.decontamination import with_benchmark_overlap
from sparkmarts.llm.embeddings import cluster_similar_vectors
from sparkmarts.llm.extraction import extract_main_text
from sparkmarts.llm.language import read_vocabulary, train_language_model, with_language
from sparkmarts.llm.licenses import scan_licenses
from sparkmarts.llm.packing import pack_chunks
from sparkmarts.llm.sharding import assign_hilbert_shards
from sparkmarts.llm.simhash import near_duplicate_groups
from sparkmarts.llm.substrings import cut_duplicate_spans
from sparkmarts.llm.tokens import tokenize_into_chunks
from sparkmarts.llm.urls import RULE_COLUMNS, with_url_verdict

SHARDS = 16
SHARD_DIMENSIONS = ("lang", "source", "size")
HELD_OUT_ONE_IN = 5
# Each rule is a (host, path, verdict) tuple.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack tokenized documents into 1,024-token sequences and return each chunk's position and token id checksum."""
    chunks = tokenize_into_chunks(
        read_table(spark, data_dir, "documents"), vocabulary_file(TOKENIZER)
    )
    return pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 13-grams, and summarize the matching benchmark items."""
    overlap = with_benchmark_overlap(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and the matching rule for each page URL."""
    rules = spark.sql("SELECT 1").select(
        inline(array(*(struct(*map(lit, rule)) for rule in URL_RULES)))
    )
    verdicts = with_url_verdict(
        read_table(spark, data_dir, "pages"), rules.toDF(*RULE_COLUMNS)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents and return word counts and a hash of the remaining text."""
    deduplicated = cut_duplicate_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    tokenized = deduplicated.withColumn(
        "words", array_remove(split("text", r"\s+"), "")
    )
    return tokenized.select(
        "doc_id",
        (coalesce(array_size("words"), lit(0)) + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(concat_ws(" ", "words"), 256).alias("kept_sha256"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document declares or quotes, with the score of the best match."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest document id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards with balanced row counts, clustered by language, source and size."""
    text = coalesce("text", lit("")).cast("binary")
    doc_stats = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        (length(text).cast("bigint") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    return assign_hilbert_shards(
        doc_stats, SHARD_DIMENSIONS, SHARDS, ties=("doc_id", "text_crc32")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", "url", extract_main_text("html").alias("text")
    )
    return pages.withColumn("n_chars", length("text").cast("bigint"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the 20% holdout set."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out(col("doc_id"))
    )
    model = train_language_model(
        docs.filter(~col("held_out")),
        read_vocabulary(vocabulary_file(LANGUAGE_VOCABULARY)),
    )
    return with_language(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's neighbor count at cosine similarity >= 0.9 and the first vector in its cluster."""
    return cluster_similar_vectors(read_table(spark, data_dir, "embeddings"))


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is held out for evaluation. Null ids yield null and are also excluded from training."""
    return crc32(doc_id.cast("string").cast("binary")) % HELD_OUT_ONE_IN == 0
