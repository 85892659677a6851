"""Column helpers shared across operators."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_prepend,
    lit,
    size,
    sort_array,
    split,
    struct,
    xxhash64,
    zip_with,
)

SPANS_TYPE = "array<struct<start:int,end:int>>"

_MAX_WORD_POSITION = 2**31 - 1


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def integer_array(values: Iterable[int]) -> Column:
    """Build a large, non-empty array literal. It is sent to the JVM as a single string and then constant-folded."""
    return split(lit(",".join(map(str, values))), ",").cast("array<bigint>")


def text_key(docs: DataFrame) -> Column:
    """Hash ``text`` to distinguish rows with the same ``doc_id`` but different text."""
    return xxhash64(docs["text"])


def merge_spans(spans: Column) -> Column:
    """Sort half-open spans and merge those that overlap or are adjacent."""
    ends = array_prepend(sort_array(spans["end"]), -1)
    starts = array_append(sort_array(spans["start"]), _MAX_WORD_POSITION)
    candidate_gaps = zip_with(
        ends, starts, lambda end, start: struct(end.alias("end"), start.alias("start"))
    )
    gaps = F.filter(candidate_gaps, lambda gap: gap["end"] < gap["start"])
    span_count = size(gaps) - 1
    return zip_with(
        F.slice(gaps, 1, span_count),
        F.slice(gaps, 2, span_count),
        lambda prev_gap, next_gap: struct(
            prev_gap["start"].alias("start"), next_gap["end"].alias("end")
        ),
    )


def count_span_words(spans: Column) -> Column:
    """Count the words covered by ``spans``, which must not overlap."""
    return aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
