"""Allow or block URLs by host and path rules, without joining the corpus to the rule lists.

Each rule is keyed by ``host + path``. Each URL yields one candidate key (a host suffix plus a path prefix) per
distinct rule shape. The candidate keys of all rows form the universe of a Bloom filter cascade, which gives an exact
membership test for rule keys. A second cascade distinguishes block rules from allow rules.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    isnull,
    left,
    length,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    zip_with,
)

from sparkmarts.llm.cascade import MAX_CASCADE_BYTES, Cascade
from sparkmarts.operators.reshape import with_column_evaluated_once

ALLOW, BLOCK = "allow", "block"
RULE_COLUMNS = ("host", "path", "verdict")

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LETTERS = "abcdefghijklmnopqrstuvwxyz"


def with_url_verdict(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_bytes: int = MAX_CASCADE_BYTES,
) -> DataFrame:
    """Add the parsed ``host`` and ``path``, the best matching ``rule`` and the ``verdict`` for each ``url``.

    The host spans from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased; the path continues
    to the next ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    A (``host``, ``path``, ``verdict``) rule matches its host and all subdomains by path prefix. The longest match
    wins, with ties broken by the longer host. If no rule matches, ``rule`` is null and the verdict is ``default``.
    If a rule is listed with both verdicts, block takes precedence. A rule must have a host, a path that is empty or
    starts with a slash, and a verdict of ``allow`` or ``block``; otherwise a ``ValueError`` is raised.
    """
    rules = _validate_rules(rules)
    shapes = (
        rules.select(size(split("host", r"\.")), length("path")).distinct().collect()
    )

    url = coalesce("url", lit(""))
    host = _lower_ascii(regexp_extract(url, _HOST_AND_PATH, 1))
    path = regexp_extract(url, _HOST_AND_PATH, 2)
    parsed_df = pages.withColumns({"host": host, "path": path})
    keys = _candidate_keys(col("host"), col("path"), shapes)

    is_rule = Cascade.build(
        rules, parsed_df.select(explode(keys).alias("key")), max_bytes
    ).contains
    is_block_rule = Cascade.build(
        rules.filter(col("verdict") == BLOCK), rules, max_bytes
    ).contains

    matches = transform(
        F.filter(keys, lambda key: is_rule(key)),
        lambda key: struct(
            length(key), length(substring_index(key, "/", 1)), key.alias("key")
        ),
    )
    verdict = (
        when(isnull("rule"), default)
        .when(is_block_rule(col("rule")), BLOCK)
        .otherwise(ALLOW)
    )
    return with_column_evaluated_once(
        parsed_df, "rule", array_max(matches)["key"]
    ).withColumn("verdict", verdict)


def _validate_rules(rules: DataFrame) -> DataFrame:
    valid = (
        col("host").rlike(r"\A[^/]+\z")
        & col("path").rlike(r"\A(/|\z)")
        & col("verdict").isin(ALLOW, BLOCK)
    )
    if (
        invalid_rule := rules.filter(~coalesce(valid, lit(False)))
        .select(*RULE_COLUMNS)
        .first()
    ):
        raise ValueError(f"Not a usable rule: {invalid_rule}")
    return rules.select(
        *RULE_COLUMNS, concat(_lower_ascii(col("host")), "path").alias("key")
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, _LETTERS.upper(), _LETTERS)


def _candidate_keys(
    host: Column, path: Column, shapes: list[tuple[int, int]]
) -> Column:
    """Return the only rule key that could match for each (host label count, path length) shape."""

    def build_key(num_labels: Column, path_length: Column) -> Column:
        return concat(
            call_function("substring_index", host, lit("."), -num_labels),
            left(path, path_length),
        )

    return zip_with(
        *(lit([shape[i] for shape in shapes]).cast("array<int>") for i in (0, 1)),
        build_key,
    )
