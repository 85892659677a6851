"""Language identification with unigram language models over a fixed public subword vocabulary.

Each language is a probability distribution over tokens. The likelihood of a text is the product of its token
probabilities, summed over all segmentations (Kudo, ACL 2018), and is computed with the forward algorithm. Training
runs expectation maximisation (EM) on per-language word counts, so it scans the corpus only once.
"""

import base64
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, isnull, lit, struct

from sparkmarts.llm import arrays
from sparkmarts.llm.columns import unique_column_name
from sparkmarts.llm.lattice import Lattice, Vocabulary
from sparkmarts.llm.words import WordCache, Words
from sparkmarts.operators.reshape import with_column_evaluated_once
from sparkmarts.workspace import Intermediates

UNDETERMINED = "und"
# The model is broadcast, so its size is capped. This allows about 660 languages with a 50,000-token vocabulary.
MAX_MODEL_BYTES = 256 * 1024 * 1024
# Long runs without whitespace are scored in segments of this many bytes. Tokens never cross a segment boundary.
SEGMENT_BYTES = 256

_LATTICE_BYTES = 32 * 1024


@dataclass(frozen=True)
class LanguageModel:
    """Unigram models for ``languages``, with log priors (document shares) and token-by-language log probabilities."""

    vocabulary: Vocabulary
    languages: Sequence[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def lattices(self, words: pa.Array) -> Iterator[tuple[slice, Lattice]]:
        """Yield (slice, lattice) pairs for chunks of ``words`` small enough to score in all languages at once."""
        for chunk in arrays.text_chunks(words, _LATTICE_BYTES):
            yield chunk, Lattice(words[chunk], self.vocabulary)


def read_vocabulary(ranks_file: str) -> Vocabulary:
    """Load a vocabulary from a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
    return Vocabulary(
        base64.b64decode(line.split()[0])
        for line in Path(ranks_file).read_bytes().splitlines()
    )


def train_language_model(
    labelled_docs: DataFrame,
    vocabulary: Vocabulary,
    iterations: int = 3,
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train a model on the rows with a non-null ``lang`` and at least one letter in ``text``.

    ``smoothing`` is added to each token's expected count. If no row qualifies, the model has no languages.
    """
    arrays.set_default_arrow_batch_size(spark := labelled_docs.sparkSession)
    training_df = labelled_docs.select(col("lang").cast("string"), "text").dropna()
    with Intermediates(spark, "language") as intermediates:
        partial_counts = training_df.mapInArrow(
            _count_words, "lang string, word binary, count bigint"
        )
        counts = intermediates.materialize(
            partial_counts.groupBy("lang", "word").agg(F.sum("count").alias("count"))
        )
        max_langs = MAX_MODEL_BYTES // (8 * len(vocabulary))
        doc_counts = dict(
            sorted(
                counts.filter(isnull("word"))
                .select("lang", "count")
                .limit(max_langs + 1)
                .collect()
            )
        )
        if len(doc_counts) > max_langs:
            raise ValueError(
                f"A model over {len(vocabulary)} pieces can hold at most {max_langs} languages"
            )

        uniform = _counts_to_log_probabilities(
            np.ones((len(vocabulary), len(doc_counts)))
        )
        model = LanguageModel(
            vocabulary,
            list(doc_counts),
            _counts_to_log_probabilities(np.array(list(doc_counts.values()))),
            uniform,
        )
        for _ in range(iterations if doc_counts else 0):
            expected_counts = _expected_piece_counts(counts.dropna(), model)
            model = replace(
                model,
                log_probabilities=_counts_to_log_probabilities(
                    expected_counts + smoothing
                ),
            )
        return model


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language of each whole ``text`` as ``lang_pred`` and its posterior probability as ``score``.

    Ties are broken alphabetically. Texts that are null or contain no letters get ``und`` with score 0, as do all texts
    if the model has no languages.
    """
    name = unique_column_name(docs, "guess")
    fields = {field: col(name)[field] for field in ("lang_pred", "score")}
    return _with_prediction(docs, model, name).withColumns(fields).drop(name)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep the rows predicted to be in one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all of the model's languages. The rows are returned unchanged.
    """
    prediction = col(name := unique_column_name(docs, "guess"))
    is_allowed = prediction["lang_pred"].isin(
        list(model.languages if languages is None else languages)
    )
    return (
        _with_prediction(docs, model, name)
        .filter(is_allowed & (prediction["score"] >= min_score))
        .drop(name)
    )


def _with_prediction(docs: DataFrame, model: LanguageModel, name: str) -> DataFrame:
    if not model.languages:
        return docs.withColumn(
            name, struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
        )
    arrays.set_default_arrow_batch_size(docs.sparkSession)

    @arrow_udf("lang_pred string, score double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        memo = WordCache(partial(_score_words, model))
        for texts in batches:
            yield arrays.map_chunks(partial(_predict_language, model, memo), texts)

    return with_column_evaluated_once(docs, name, identify("text"))


def _counts_to_log_probabilities(counts: np.ndarray) -> np.ndarray:
    return np.log(counts / counts.sum(axis=0))


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\pL").fill_null(False)


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the lowercased words, each with a leading space to match the vocabulary, and the per-text offsets."""
    words = Words.of(pc.ascii_lower(texts))
    data, offsets = arrays.to_byte_buffer(
        pc.binary_join_element_wise(b"", words.values, b" ")
    )
    num_segments = -(-np.diff(offsets) // SEGMENT_BYTES)
    starts = np.repeat(offsets[:-1], num_segments) + SEGMENT_BYTES * arrays.ranges(
        np.zeros_like(num_segments), num_segments
    )
    return (
        arrays.build_binary_array(data, np.append(starts, len(data))),
        arrays.lengths_to_offsets(num_segments)[words.offsets],
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts per language. Rows with a null word hold the document counts."""
    for batch in batches:
        batch = batch.filter(_has_letter(batch["text"]))
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in arrays.text_chunks(texts, 2 * arrays.CHUNK_BYTES):
                words = pa.chunked_array(
                    [
                        _pretokenize(texts[chunk])[0],
                        pa.nulls(len(texts[chunk]), pa.binary()),
                    ]
                )
                word, count = pc.value_counts(words).flatten()
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(word)),
                        "word": word,
                        "count": count,
                    }
                )


def _expected_piece_counts(word_counts: DataFrame, model: LanguageModel) -> np.ndarray:
    partial_sums = word_counts.mapInArrow(
        partial(_run_expectation_step, model), "cell bigint, expected double"
    )
    # Sum as decimals so that the result does not depend on aggregation order.
    sums = partial_sums.groupBy("cell").agg(
        F.sum(col("expected").cast("decimal(28,6)")).cast("double")
    )
    flat_indices, values = (column.to_numpy() for column in sums.toArrow().columns)
    return np.bincount(flat_indices, values, model.log_probabilities.size).reshape(
        model.log_probabilities.shape
    )


def _run_expectation_step(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    expected_counts = np.zeros_like(model.log_probabilities)
    for batch in batches:
        for language in batch["lang"].unique():
            lang_idx = model.languages.index(language.as_py())
            rows = batch.filter(pc.equal(batch["lang"], language))
            for chunk, lattice in model.lattices(rows["word"]):
                weights = rows["count"][chunk].to_numpy()
                expected_counts[:, lang_idx] += lattice.expected_counts(
                    model.log_probabilities[:, lang_idx], weights
                )
    flat_indices = np.flatnonzero(expected_counts)
    yield pa.record_batch(
        {"cell": flat_indices, "expected": expected_counts.ravel()[flat_indices]}
    )


def _score_words(model: LanguageModel, words: pa.Array) -> np.ndarray:
    scores = np.zeros((len(words), len(model.languages)), np.float32)
    for chunk, lattice in model.lattices(words):
        scores[chunk] = lattice.log_likelihoods(model.log_probabilities)
    return scores


def _predict_language(
    model: LanguageModel, memo: WordCache, texts: pa.Array
) -> pa.Array:
    words, offsets = _pretokenize(texts)
    word_scores, indices = memo.look_up(words)
    log_joint = np.column_stack(
        [
            arrays.segment_sums(scores[indices].astype(float), offsets)
            for scores in word_scores.T
        ]
    )
    log_joint += model.log_priors
    posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(axis=1)
    best_lang = pa.array(model.languages).take(log_joint.argmax(axis=1))
    has_letter = _has_letter(texts)
    return arrays.build_struct_array(
        lang_pred=pc.if_else(has_letter, best_lang, UNDETERMINED),
        score=pc.if_else(has_letter, posterior, 0.0),
    )
