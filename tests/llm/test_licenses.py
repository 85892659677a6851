"""Test licence scanning against a brute-force reference that scores every passage with every template."""

import random
import re
import textwrap
from collections import Counter, namedtuple
from itertools import pairwise

import pytest

from sparkmarts.llm import queries
from sparkmarts.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from sparkmarts.llm.licenses import find_license_matches, scan_licenses
from tests.comparing import get_physical_plan, rows
from tests.llm.corpora import make_corpus_df, random_text, read_rows

# A fictional copyright holder.
COPYRIGHT_HOLDER = "Made Up Widgets Ltd"

Match = namedtuple("Match", "score length start end name pairs")


def tokenize(text):
    return re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens"))


def reference_matches(text, template_bigrams, threshold):
    known_bigrams = set().union(*(bigrams for _, bigrams in template_bigrams))
    max_bigrams = 2 * max(len(bigrams) for _, bigrams in template_bigrams) / threshold
    segments = [
        words
        for segment in re.split(r"\n|(?<=[.!?])\s", text)
        if (words := tokenize(segment))
    ]
    for start in range(len(segments)):
        span_bigrams, shared_bigrams, last_word = set(), set(), []
        for end in range(start, len(segments)):
            new_bigrams = set(pairwise(last_word + segments[end]))
            last_word = segments[end][-1:]
            span_bigrams |= new_bigrams
            shared_bigrams |= new_bigrams & known_bigrams
            if len(span_bigrams) > max_bigrams:
                break
            if span_bigrams and 2 * len(shared_bigrams) >= threshold * len(
                span_bigrams
            ):
                scores = (
                    (
                        -2
                        * len(span_bigrams & bigrams)
                        / (len(span_bigrams) + len(bigrams)),
                        name,
                        bigrams,
                    )
                    for name, bigrams in template_bigrams
                )
                score, name, bigrams = min(scores, key=lambda candidate: candidate[:2])
                if -score >= threshold:
                    yield Match(score, end - start, start, end, name, bigrams)


def reference_scan(docs, templates=TEMPLATES, threshold=0.8):
    template_bigrams = [
        (name, set(pairwise(tokenize(text)))) for name, text in templates
    ]
    expected = Counter()
    for doc_id, text in docs:
        selected = []
        for match in sorted(reference_matches(text or "", template_bigrams, threshold)):
            overlapping = [
                other
                for other in selected
                if other.start <= match.end and match.start <= other.end
            ]
            if all(other.pairs < match.pairs for other in overlapping):
                selected = [
                    other
                    for other in selected
                    if other not in overlapping or other.name == match.name
                ] + [match]
        matches = sorted((match.score, match.name) for match in selected)
        best = (matches[0][1], -matches[0][0]) if matches else (None, None)
        expected[doc_id, *best, *sorted({name for _, name in matches})] += 1
    return expected


def flatten_scan_results(scan_df):
    return Counter((*row[:3], *row[3]) for row in rows(scan_df))


def longest_template(license_id):
    return " ".join(
        max((text for name, text in TEMPLATES if name == license_id), key=len).split()
    )


def wrap_clauses(text):
    return "\n\n".join(
        textwrap.fill(clause, 72)
        for clause in re.split(r" (?=\d\. |THIS SOFTWARE IS)", text)
    )


def amid_prose(text):
    before, after = (
        textwrap.fill(random_text(random.Random(seed), 400), 72) for seed in (1, 2)
    )
    return f"{before}\n{text}\n{after}"


def test_scan_matches_reference(spark, corpus):
    expected = reference_scan(read_rows(corpus, "documents", "doc_id", "text"))
    assert flatten_scan_results(queries.document_licenses(spark, corpus)) == expected


@pytest.mark.parametrize("threshold", [0.4, 0.8, 1.0])
def test_size_and_keyword_pruning_preserves_all_matches(spark, threshold):
    rng = random.Random(9)
    templates = [
        (f"terms-{i}", random_text(rng, rng.randint(1, 30), 120)) for i in range(25)
    ]
    docs = []
    for doc_id in range(400):
        words = rng.choice(templates)[1].split()[rng.randrange(6) :]
        docs.append(
            (doc_id, f"{' '.join(words)} {random_text(rng, rng.randrange(8), 120)}")
        )
    scan_df = scan_licenses(
        make_corpus_df(spark, "documents", docs), templates, threshold
    )
    assert flatten_scan_results(scan_df) == reference_scan(docs, templates, threshold)


def test_identifies_licenses_in_notices_headers_and_full_texts(spark):
    mit, bsd = (
        max((text for name, text in TEMPLATES if name == license_id), key=len)
        for license_id in ("MIT", "BSD-3-Clause")
    )
    header = textwrap.indent(textwrap.fill(" ".join(mit.split())), "# ")
    expected = {
        f"# Copyright 2020 Made Up\n#\n{header}\n\n{random_text(random.Random(0), 500)}": [
            "MIT"
        ],
        f"Copyright 2020 Made Up\n{bsd}": ["BSD-3-Clause"],
        "Some prose.\nLICENCED under CC BY-NC 4.0\nMore prose.": ["CC-BY-NC-4.0"],
        "Licensed under CC BY 4.0.": ["CC-BY-4.0"],
        "This work is licensed under the GNU General Public License, version 2.": [
            "GPL-2.0"
        ],
        "(c) 2020 Made Up. All rights reserved. Released under the MIT License.": [
            ALL_RIGHTS_RESERVED,
            "MIT",
        ],
        "The pilot was released under the terms of a provisional license.": [],
    }
    docs_df = make_corpus_df(spark, "documents", enumerate(expected))
    assert [row[3] for row in sorted(rows(scan_licenses(docs_df)))] == list(
        expected.values()
    )
    assert not re.search(
        "Python|InArrow|NestedLoop|Cartesian",
        get_physical_plan(find_license_matches(docs_df)),
    )


def test_finds_line_wrapped_licenses_in_long_documents(spark):
    bsd2, bsd3, gpl = map(longest_template, ("BSD-2-Clause", "BSD-3-Clause", "GPL-3.0"))
    prose = random_text(random.Random(3), 40)
    expected = {
        wrap_clauses(bsd3): "BSD-3-Clause",
        textwrap.indent(wrap_clauses(bsd2), " * ", lambda line: True): "BSD-2-Clause",
        textwrap.fill(gpl, 72): "GPL-3.0",
        textwrap.fill(f"{prose}. {gpl} {prose}", 72): "GPL-3.0",
        "\r\n".join(bsd3.split()): "BSD-3-Clause",
        "All rights\nreserved.\n" * 2000: ALL_RIGHTS_RESERVED,
    }
    docs_df = make_corpus_df(spark, "documents", enumerate(map(amid_prose, expected)))
    exact_matches = [
        (doc_id, name, 1.0, name) for doc_id, name in enumerate(expected.values())
    ]
    assert sorted(flatten_scan_results(scan_licenses(docs_df))) == exact_matches


def test_reports_adjacent_licenses_but_not_nested_matches(spark):
    bsd2, bsd3 = map(longest_template, ("BSD-2-Clause", "BSD-3-Clause"))
    bsd3_with_holder = wrap_clauses(
        bsd3.replace("the copyright holder", COPYRIGHT_HOLDER)
    )
    notices = (
        "This software is licensed under the terms of the MIT License. "
        "Released under the GNU Affero General Public License, version 3."
    )
    expected = {
        f"Copyright {COPYRIGHT_HOLDER}. All rights reserved.\n{bsd3_with_holder}": [
            "BSD-3-Clause",
            ALL_RIGHTS_RESERVED,
        ],
        f"{wrap_clauses(bsd2)}\n{bsd3_with_holder}": ["BSD-2-Clause", "BSD-3-Clause"],
        textwrap.fill(notices, 30): ["AGPL-3.0", "MIT"],
    }
    docs_df = make_corpus_df(spark, "documents", enumerate(map(amid_prose, expected)))
    assert [row[3] for row in sorted(rows(scan_licenses(docs_df)))] == list(
        expected.values()
    )


@pytest.mark.parametrize("threshold", [0.4, 0.8, 1.0])
def test_scores_every_span_of_lines_and_sentences(spark, threshold):
    rng = random.Random(4)
    texts = [random_text(rng, rng.randint(1, 12), 15) for _ in range(10)]
    texts += [f"{text} {random_text(rng, 4, 15)}" for text in texts[:5]]
    templates = [(f"terms-{i % 12}", text) for i, text in enumerate(texts)]
    docs = []
    for doc_id in range(150):
        parts = (
            f"{rng.choice(texts)} {random_text(rng, rng.randrange(20), 30)}"
            for _ in range(4)
        )
        words = [word for word in " ".join(parts).split() if rng.random() < 0.95]
        docs.append(
            (
                doc_id,
                "".join(
                    word + rng.choice([" ", " ", " ", "\n", ". ", "\n\n"])
                    for word in words
                ),
            )
        )
    scan_df = scan_licenses(
        make_corpus_df(spark, "documents", docs), templates, threshold
    )
    assert flatten_scan_results(scan_df) == reference_scan(docs, templates, threshold)
