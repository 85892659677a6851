"""Test URL rules against brute-force matching, and the filter cascade against the key set it encodes."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from sparkmarts.llm import queries
from sparkmarts.llm.cascade import Cascade
from sparkmarts.llm.urls import RULE_COLUMNS, with_url_verdict
from tests.building import make_df
from tests.comparing import get_physical_plan, rows
from tests.llm.corpora import make_corpus_df


def judge(spark, urls, rules, **options):
    pages_df = make_corpus_df(spark, "pages", enumerate(urls))
    verdicts_df = with_url_verdict(
        pages_df,
        make_df(spark, dict.fromkeys(RULE_COLUMNS, "string"), rules),
        **options,
    )
    return rows(verdicts_df.select("host", "path", "rule", "verdict"))


def keys(spark, *range_args):
    return spark.range(*range_args).select(col("id").cast("string").alias("key"))


def test_url_matching_edge_cases(spark):
    expected = {
        "https://a.WWW.Example.com/en/x?y#z": (
            "a.www.example.com",
            "/en/x",
            "www.example.com/en/",
            "allow",
        ),
        "http://example.com/en/": ("example.com", "/en/", "example.com/en/", "block"),
        "http://example.com/en": ("example.com", "/en", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com?next=/en/": ("example.com", "", None, "allow"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
        "://net/es/\nx://com/": ("net", "/es/\nx://com/", "net/es/", "block"),
        "ftp://É..net/fr/": ("É..net", "/fr/", "net/fr/", "block"),
        "example.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert judge(spark, expected, queries.URL_RULES) == list(expected.values())


def test_overlapping_rules_use_longest_match(spark):
    rng = random.Random(8)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 5)))
        return host, "".join(rng.choices(["/x", "/y", "/xy"], k=rng.randrange(4)))

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(300)
    ]
    url_parts = [generate_host_and_path() for _ in range(1500)]
    expected = []
    for host, path in url_parts:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
            default=None,
        )
        expected.append(
            (host, path, best[0] + best[1], best[2])
            if best
            else (host, path, None, "block")
        )
    assert (
        judge(
            spark,
            [f"http://{host}{path}" for host, path in url_parts],
            rules,
            default="block",
        )
        == expected
    )


def test_empty_rules_use_default_verdict(spark):
    assert judge(spark, ["http://a.com/"], []) == [("a.com", "/", None, "allow")]


@pytest.mark.parametrize(
    "rule",
    [("", "/", "block"), ("a/b", "/", "block"), ("a", "b", "block"), ("a", "/", None)],
)
def test_rejects_invalid_rule(spark, rule):
    with pytest.raises(ValueError, match="usable rule"):
        judge(spark, [], [rule])


def test_cascade_eliminates_first_level_false_positives(spark):
    universe_df = keys(spark, 300_000)
    cascade = Cascade.build(keys(spark, 0, 300_000, 10), universe_df, min_bits=64)
    key = col("key")
    outcomes = Counter(
        rows(
            universe_df.select(
                key.endswith("0"), cascade.contains(key), cascade.levels[0].accepts(key)
            )
        )
    )
    assert set(outcomes) == {
        (True, True, True),
        (False, False, True),
        (False, False, False),
    }
    assert (
        len(cascade.levels) >= 3
        and 8 * sum(len(level.words) for level in cascade.levels) < 2 * 30_000
    )


def test_rejects_cascade_exceeding_max_bytes(spark):
    with pytest.raises(ValueError, match="more than 2000 bytes"):
        Cascade.build(keys(spark, 10_000), keys(spark, 10), max_bytes=2000)


def test_verdict_plan_has_no_join_shuffle_or_python_udf(spark, sample_data):
    plan = get_physical_plan(queries.url_verdicts(spark, sample_data))
    assert not any(
        keyword in plan for keyword in ("Join", "Exchange", "Python", "Arrow", "html")
    )
