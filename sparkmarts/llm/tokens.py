"""Tokenize documents and split them into chunks that fit a training sequence."""

import json
from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from sparkmarts.llm import arrays

SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2
# Token ids are stored as little-endian uint32.
TOKEN_ID_DTYPE = np.dtype("<u4")

# The byte-level BPE pre-tokenization regex, and the bytes that map to their own code point in tokenizer files.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def tokenize_into_chunks(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Return one row per token chunk: ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and binary ``ids``.

    Each ``text`` is encoded using a ``tokenizers`` file and terminated with ``end_id``, so null or empty text yields
    one token. Only documents longer than ``capacity`` tokens are split: the first chunk holds the remainder and the
    rest are full. The file is read on the driver and broadcast, so executors do not need a copy.
    """
    arrays.set_default_arrow_batch_size(docs.sparkSession)
    definition = json.loads(Path(tokenizer_file).read_bytes()) | {
        "truncation": None,
        "padding": None,
    }
    tokenize = partial(
        _tokenize,
        json.dumps(definition),
        _get_tiktoken_args(definition),
        capacity,
        end_id,
    )
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start bigint, length bigint, ids binary"
    return docs.select("doc_id", "text").mapInArrow(tokenize, schema)


def _get_tiktoken_args(definition: dict) -> dict | None:
    """Return ``tiktoken`` arguments that reproduce the tokenizer's ids, or None if it is not plain byte-level BPE."""
    model = definition["model"]
    byte_level = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    if (
        definition["normalizer"]
        or not byte_level.items() <= (definition["pre_tokenizer"] or {}).items()
    ):
        return None
    if model["type"] != "BPE" or model.get("dropout"):
        return None
    non_printable = (b for b in range(256) if b not in _PRINTABLE_BYTES)
    char_to_byte = {chr(b): b for b in _PRINTABLE_BYTES} | {
        chr(256 + i): b for i, b in enumerate(non_printable)
    }
    merged = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    ids = [model["vocab"].get(token) for token in (*char_to_byte, *merged)]
    if None in ids or ids[256:] != sorted(set(ids[256:])):
        return None
    return {
        "pat_str": _BYTE_LEVEL_SPLIT,
        "mergeable_ranks": {
            bytes(map(char_to_byte.get, token)): i
            for token, i in zip((*char_to_byte, *merged), ids)
        },
        "special_tokens": {
            token["content"]: token["id"] for token in definition["added_tokens"]
        },
    }


def _build_encoder(definition: str, plain: dict | None) -> Callable[[str], np.ndarray]:
    """Build an encoder that uses ``tiktoken`` when possible, since it is several times faster.

    Falls back to ``tokenizers`` for text that ``tiktoken`` rejects, such as text containing a special token.
    """
    tiktoken_encoding = plain and tiktoken.Encoding("plain", **plain)
    get_fallback_tokenizer = cache(lambda: Tokenizer.from_str(definition))

    def encode(text: str) -> np.ndarray:
        if tiktoken_encoding:
            with suppress(ValueError):
                return tiktoken_encoding.encode_to_numpy(text)
        return np.array(
            get_fallback_tokenizer().encode(text, add_special_tokens=False).ids,
            TOKEN_ID_DTYPE,
        )

    return encode


def _tokenize(
    definition: str,
    plain: dict | None,
    capacity: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encode = _build_encoder(definition, plain)
    for batch in batches:
        for row_slice in arrays.text_chunks(batch["text"]):
            encodings = list(map(encode, arrays.iter_strings(batch["text"][row_slice])))
            lengths = np.array(list(map(len, encodings)))
            ids = np.insert(
                np.concatenate(encodings, dtype=TOKEN_ID_DTYPE),
                np.cumsum(lengths),
                end_id,
            )
            yield _build_chunk_batch(
                batch["doc_id"][row_slice], ids, lengths + 1, capacity
            )


def _build_chunk_batch(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    chunk_counts = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    chunk_idx = arrays.ranges(np.zeros_like(chunk_counts), chunk_counts)
    end = doc_lengths[doc_idx] - (chunk_counts[doc_idx] - 1 - chunk_idx) * capacity
    length = np.minimum(end, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": chunk_idx.astype(np.int32),
            "start": end - length,
            "length": length,
            "ids": arrays.build_binary_array(
                ids.view(np.uint8),
                arrays.lengths_to_offsets(length) * TOKEN_ID_DTYPE.itemsize,
            ),
        }
    )
