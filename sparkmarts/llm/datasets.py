"""Access to the corpus tables in a data directory and the public vocabularies used by the built-in jobs."""

import os

from pyspark.sql import DataFrame, SparkSession

TOKENIZER = "byte_bpe_50k.json"
LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the following Parquet tables, including any extra columns:

    * ``documents``: doc_id, text, lang, source, n_chars.
    * ``benchmark``: item_id, text.
    * ``pages``: page_id, url, html.
    * ``embeddings``: vec_id, embedding.
    """
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_file(name: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
