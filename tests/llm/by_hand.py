"""Naive Python reference implementations of the corpus operators."""

import re
import string
from collections import Counter, defaultdict
from collections.abc import Callable
from itertools import combinations

import xxhash

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def windows(words: list[str], ngram_size: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]


def deduplicate_words(docs: list[tuple], ngram_size: int = 50) -> list[list[str]]:
    """Return the words of each (id, text) row, excluding n-grams that also occur in a document with a smaller ID."""
    min_id_by_ngram = {}
    for doc_id, text in sorted(row for row in docs if None not in row):
        for ngram in windows(spaced_words(text), ngram_size):
            min_id_by_ngram.setdefault(ngram, doc_id)
    deduplicated = []
    for doc_id, text in docs:
        words = spaced_words(text)
        starts = [
            pos
            for pos, ngram in enumerate(windows(words, ngram_size))
            if doc_id is not None and min_id_by_ngram[ngram] < doc_id
        ]
        duplicate_positions = {
            pos for start in starts for pos in range(start, start + ngram_size)
        }
        deduplicated.append(
            [word for pos, word in enumerate(words) if pos not in duplicate_positions]
        )
    return deduplicated


def find_benchmark_matches(
    texts: list[str | None], items: list[tuple], ngram_size: int = 13
) -> list[tuple[set, set]]:
    """For each text, return the word positions covered by benchmark n-grams and the IDs of the matching items."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := alphanumeric_words(text):
            for ngram in windows(words, min(ngram_size, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    hits, sizes = [], set(map(len, item_ids_by_ngram))
    for words in map(alphanumeric_words, texts):
        matches = [
            pair
            for size in sizes
            for pair in enumerate(windows(words, size))
            if pair[1] in item_ids_by_ngram
        ]
        positions = {
            pos for start, ngram in matches for pos in range(start, start + len(ngram))
        }
        hits.append(
            (
                positions,
                {
                    item_id
                    for _, ngram in matches
                    for item_id in item_ids_by_ngram[ngram]
                }
                - {None},
            )
        )
    return hits


def simhash(text: str | None, shingle_size: int = 4) -> int:
    words = spaced_words((text or "").translate(_LOWER))
    shingles = windows(words, min(shingle_size, len(words))) if words else []
    bits = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * column.count("1") > len(bits))) for column in zip(*bits)),
        2,
    )


def find_connected_components(
    values: list, has_edge: Callable[[object, object], bool]
) -> tuple[list[frozenset], Counter]:
    """Return each value's connected component as a set of indices, and the node degrees by index."""
    components = [frozenset([node]) for node in range(len(values))]
    degrees = Counter()
    for left, right in combinations(range(len(values)), 2):
        if has_edge(values[left], values[right]):
            degrees.update((left, right))
            if right not in components[left]:
                merged = components[left] | components[right]
                for node in merged:
                    components[node] = merged
    return components, degrees


def get_min_id(ids: list[int | None], component: frozenset) -> int | None:
    return min((ids[node] for node in component if ids[node] is not None), default=None)
