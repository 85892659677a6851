"""Licence detection by Dice similarity over word bigrams, using only built-in Spark functions.

A licence may be a whole file or one sentence of a long text, with arbitrary line wrapping. Each text is therefore
split into segments at line and sentence boundaries, and every run of consecutive segments is a passage to compare with
the templates. Bigram sets of sizes a and b with s in common have a Dice coefficient of 2s / (a + b). This can reach a
threshold t only if a * t / (2 - t) <= b <= a * (2 - t) / t, so only templates in that size range are candidates.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    array_remove,
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count_if,
    element_at,
    exists,
    explode,
    flatten,
    floor,
    forall,
    from_json,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    length,
    lit,
    lower,
    min_by,
    posexplode,
    replace,
    reverse,
    sequence,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from sparkmarts.llm.columns import text_key
from sparkmarts.llm.license_templates import TEMPLATES
from sparkmarts.operators.reshape import with_column_evaluated_once
from sparkmarts.workspace import materialize

# The template bigrams are broadcast, so the total template length is capped.
MAX_TEMPLATE_CHARACTERS = 8_000_000

# Matches the end of a line or a sentence.
_SENTENCE_BOUNDARY = r"\n|(?<=[.!?])\s"
_TOLERANCE = 1e-9


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return each row's ``doc_id``, best-matching ``license`` with its ``dice`` score, and all ``licenses`` found.

    ``templates`` are (licence, text) pairs. Texts are lowercased and tokenized into alphanumeric runs, with "licence"
    normalised to "license". Each passage is assigned its most similar licence if the score reaches ``threshold``, with
    ties broken alphabetically. When passages overlap, the highest-scoring match is kept, unless another match's
    template is a strict superset of its template (for example, BSD-3-Clause contains the BSD-2-Clause conditions).
    ``licenses`` is sorted. Rows without a match, including any with fewer than two words, get a null licence, a null
    score and an empty list.
    """
    matches = find_license_matches(docs, templates, threshold).groupBy(
        "doc_id", "text_key"
    )
    detected = matches.agg(
        _best_match().alias("best"),
        sort_array(collect_set("license")).alias("licenses"),
    )
    detected = materialize(detected, "licenses")
    doc_keys = docs.select("doc_id", text_key(docs).alias("text_key"))
    join_cond = doc_keys["doc_id"].eqNullSafe(detected["doc_id"]) & (
        doc_keys["text_key"] == detected["text_key"]
    )
    licenses = coalesce("licenses", array().cast("array<string>")).alias("licenses")
    return doc_keys.join(detected, join_cond, "left").select(
        doc_keys["doc_id"], "best.license", "best.dice", licenses
    )


def find_license_matches(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return the ``license`` and ``dice`` score of every accepted passage per distinct (``doc_id``, ``text_key``)."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"The templates may hold at most {MAX_TEMPLATE_CHARACTERS} characters"
        )
    min_ratio = threshold / (2 - threshold)
    templates_df = _template_bigrams(docs.sparkSession, templates, min_ratio)
    template_rows = sorted(templates_df.select("template", "wording", "keys").collect())
    bigram_sets = [set(row.wording) for row in template_rows]
    blocking_keys = sorted({key for row in template_rows for key in row["keys"]})
    max_size = templates_df.agg(F.max("most")).first()[0] or 0

    passages = _candidate_passages(
        _blocks(docs, blocking_keys, max_size),
        sorted(set().union(*bigram_sets)),
        max_size,
        min_ratio,
    )
    sizes = templates_df.select(
        "template", explode(sequence("fewest", "most")).alias("size")
    )
    candidate_pairs = passages.join(broadcast(sizes), "size").join(
        broadcast(templates_df.select("template", "license", "wording")), "template"
    )
    dice = (
        2
        * F.size(array_intersect("bigrams", "wording"))
        / (col("size") + F.size("wording"))
    )
    scored = with_column_evaluated_once(candidate_pairs, "dice", dice).filter(
        col("dice") >= threshold
    )
    best = min_by(
        struct("license", "dice", "template"),
        struct(-col("dice"), "license", "template"),
    )
    # Passages with the same start and size have the same bigrams, so keep only the shortest.
    matches = scored.groupBy("doc_id", "text_key", "start", "size").agg(
        F.min("end").alias("end"), best.alias("best")
    )
    return _resolve_overlaps(
        matches.select("doc_id", "text_key", "start", "end", "best.*"), bigram_sets
    )


def _blocks(docs: DataFrame, blocking_keys: list[str], max_size: int) -> DataFrame:
    """Split each text into blocks of bigrams and return the blocks in which a match could end.

    ``trail`` lists the block's bigrams in reverse order, followed by a lookback of the ``max_size + 1`` most recent
    distinct bigrams before the block. This lets a passage extend back any distance without rescanning repetitive text
    for every segment. ``starts`` holds the segment in which each bigram begins. ``ends`` covers only the block's own
    bigrams and holds the segment that each one ends, if any.
    """

    def has_blocking_key(bigrams: Column) -> Column:
        return exists(bigrams, lambda bigram: bigram.isin(blocking_keys))

    def build_entry(bigram: Column, pos: Column) -> Column:
        start, end, next_segment = (
            get("piece_of", pos + offset) for offset in range(3)
        )
        ended_segment = when(~end.eqNullSafe(next_segment), end)
        return struct(
            bigram.alias("bigram"), start.alias("start"), ended_segment.alias("end")
        )

    def get_latest_distinct(entries: Column) -> Column:
        def deduplicate(bigrams: Column) -> Column:
            distinct = F.slice(array_distinct(bigrams), 1, max_size + 1)
            return transform(
                distinct, lambda bigram: get(entries, _place(bigrams, bigram))
            )

        return _evaluate_once(entries["bigram"], deduplicate)

    def append_lookback(acc: Column, block: Column) -> Column:
        return concat(
            acc,
            array(
                _evaluate_once(concat(block, element_at(acc, -1)), get_latest_distinct)
            ),
        )

    texts = docs.select("doc_id", text_key(docs).alias("text_key"), "text")
    texts = with_column_evaluated_once(texts, "words", _words(col("text"))).filter(
        has_blocking_key(_bigrams(col("words")))
    )
    texts = with_column_evaluated_once(
        texts, "pieces", transform(split("text", _SENTENCE_BOUNDARY), _words)
    )
    segment_ids = transform(
        F.filter("pieces", lambda words: F.size(words) > 0), _segment_ids_per_word
    )
    texts = with_column_evaluated_once(texts, "piece_of", flatten(segment_ids))
    texts = with_column_evaluated_once(
        texts, "entries", transform(_bigrams(col("words")), build_entry)
    )

    block_size = greatest(sqrt(F.size("entries")).cast("int"), lit(max_size + 1))
    block_starts = sequence(lit(1), F.size("entries"), block_size)
    texts = with_column_evaluated_once(
        texts,
        "blocks",
        transform(
            block_starts, lambda pos: reverse(F.slice("entries", pos, block_size))
        ),
    )
    lookbacks = aggregate(
        F.slice("blocks", 1, F.size("blocks") - 1),
        array(F.slice("entries", 1, 0)),
        append_lookback,
    )
    zipped = zip_with(
        "blocks",
        lookbacks,
        lambda block, lookback: struct(
            block.alias("own"), concat(block, lookback).alias("all")
        ),
    )
    blocks = texts.select("doc_id", "text_key", inline(zipped)).filter(
        has_blocking_key(col("all.bigram"))
    )
    columns = {"trail": "all.bigram", "starts": "all.start", "ends": "own.end"}
    return blocks.select(
        "doc_id",
        "text_key",
        *(col(field).alias(name) for name, field in columns.items()),
    )


def _candidate_passages(
    blocks: DataFrame, template_bigrams: list[str], max_size: int, min_ratio: float
) -> DataFrame:
    """Return candidate passages from segment ``start`` to segment ``end``, with their ``bigrams`` and ``size``.

    A passage's bigrams are a prefix of the distinct bigrams read backwards from its end. Only the shortest passage is
    kept for each prefix. A match shares at least ``min_ratio`` of its bigrams with its template, so at least that
    fraction must be in ``template_bigrams``.
    """

    def get_start_segment(size: Column) -> Column:
        return get(
            "starts", col("place") + _place(col("behind"), get("recent", size - 1))
        )

    def is_candidate(size: Column) -> Column:
        min_overlap = greatest(ceil(size * min_ratio - _TOLERANCE).cast("int"), lit(1))
        is_segment_aligned = ~get_start_segment(size).eqNullSafe(
            get_start_segment(size + 1)
        )
        return (get("known_at", min_overlap - 1) < size) & is_segment_aligned

    ends = blocks.select("*", posexplode("ends").alias("place", "end")).filter(
        isnotnull("end")
    )
    ends = with_column_evaluated_once(
        ends, "behind", F.slice("trail", col("place") + 1, F.size("trail"))
    )
    ends = with_column_evaluated_once(
        ends, "recent", F.slice(array_distinct("behind"), 1, max_size + 1)
    )
    positions = transform(
        "recent",
        lambda bigram, pos: when(bigram.isin(template_bigrams), pos).otherwise(-1),
    )
    ends = with_column_evaluated_once(ends, "known_at", array_remove(positions, -1))
    size_limit = least(
        ceil(F.size("known_at") / min_ratio), F.size("recent"), lit(max_size)
    ).cast("int")
    candidates = ends.withColumn(
        "size", explode(F.filter(sequence(lit(0), size_limit), is_candidate))
    )
    start = get_start_segment(col("size"))
    bigrams = F.slice("recent", 1, col("size"))
    return candidates.select(
        "doc_id",
        "text_key",
        start.alias("start"),
        "end",
        bigrams.alias("bigrams"),
        "size",
    )


def _resolve_overlaps(matches: DataFrame, bigram_sets: list[set[str]]) -> DataFrame:
    """Resolve overlapping matches so that part of one licence is not reported as a different licence.

    Matches are accepted greedily, highest score first, then shortest first. A match that overlaps accepted matches is
    dropped unless its template is a strict superset of each of theirs. In that case it replaces the overlapping matches
    for other licences. Returns the ``license`` and ``dice`` score of each accepted match.
    """
    subset_ids = [
        [idx for idx, other in enumerate(bigram_sets) if other < bigrams]
        for bigrams in bigram_sets
    ]
    subsets = get(
        from_json(lit(json.dumps(subset_ids)), "array<array<int>>"), col("template")
    )

    def merge_match(acc: Column, match: Column) -> Column:
        def is_disjoint(other: Column) -> Column:
            return (other["end"] < match["start"]) | (match["end"] < other["start"])

        can_accept = forall(
            acc,
            lambda other: is_disjoint(other)
            | array_contains(match["extends"], other["template"]),
        )
        retained = F.filter(
            acc,
            lambda other: is_disjoint(other) | (other["license"] == match["license"]),
        )
        return when(can_accept, concat(retained, array(match))).otherwise(acc)

    window = Window.partitionBy("doc_id", "text_key").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    with_group_id = matches.withColumn(
        "is_first", col("start") > prev_max_end
    ).withColumn("chain", count_if("is_first").over(window))
    rank = struct(
        (-col("dice")).alias("distance"), (col("end") - col("start")).alias("length")
    )
    ranked = struct(
        rank.alias("rank"),
        "start",
        "end",
        "license",
        "dice",
        "template",
        subsets.alias("extends"),
    )
    groups = with_group_id.groupBy("doc_id", "text_key", "chain").agg(
        sort_array(collect_list(ranked)).alias("matches")
    )
    accepted = aggregate("matches", F.slice("matches", 1, 0), merge_match)
    return groups.select("doc_id", "text_key", inline(accepted)).select(
        "doc_id", "text_key", "license", "dice"
    )


def _best_match() -> Column:
    return min_by(struct("license", "dice"), struct(-col("dice"), "license"))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    return transform(array(value), func)[0]


def _place(bigrams: Column, bigram: Column) -> Column:
    return array_position(bigrams, bigram).cast("int") - 1


def _segment_ids_per_word(words: Column, piece: Column) -> Column:
    return array_repeat(piece, F.size(words))


def _words(text: Column) -> Column:
    normalized = replace(lower(text), lit("licenc"), lit("licens"))
    return array_remove(split(normalized, r"[^\p{L}\p{N}]+"), "")


def _bigrams(words: Column) -> Column:
    num_bigrams = greatest(F.size(words) - 1, lit(0))
    return zip_with(
        F.slice(words, 1, num_bigrams),
        F.slice(words, 2, num_bigrams),
        lambda a, b: concat_ws(" ", a, b),
    )


def _template_bigrams(
    spark: SparkSession, templates: Sequence[tuple[str, str]], min_ratio: float
) -> DataFrame:
    """Return each template's bigrams (``wording``), match size bounds (``fewest``, ``most``) and blocking ``keys``.

    The keys implement prefix filtering: a match shares at least ``fewest`` bigrams with the template, so it must
    contain at least one of any ``size - fewest + 1`` of them. The bigrams with the longest words are chosen as keys.
    """
    template_array = from_json(lit(json.dumps(list(templates))), "array<array<string>>")
    templates_df = spark.sql("SELECT 1").select(
        posexplode(template_array).alias("template", "pair")
    )
    tokenized = with_column_evaluated_once(
        templates_df.withColumn("license", col("pair")[0]),
        "words",
        _words(col("pair")[1]),
    )
    size = F.size("wording")
    with_bounds = with_column_evaluated_once(
        tokenized, "wording", array_distinct(_bigrams(col("words")))
    ).withColumns(
        {
            "fewest": ceil(size * min_ratio - _TOLERANCE),
            "most": floor(size / min_ratio + _TOLERANCE),
        }
    )
    longest_first = sort_array(transform("wording", _bigram_sort_key), asc=False)[
        "bigram"
    ]
    return with_bounds.withColumn(
        "keys", F.slice(longest_first, 1, (size - col("fewest") + 1).cast("int"))
    )


def _bigram_sort_key(bigram: Column) -> Column:
    max_word_length = array_max(
        transform(split(bigram, " "), lambda word: length(word))
    )
    return struct(max_word_length.alias("length"), bigram.alias("bigram"))
