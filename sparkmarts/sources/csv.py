"""Parse line-based CSV into a declared set of string columns.

Spark's CSV reader supports only one quote escape style at a time, cannot distinguish empty fields from missing ones,
and guesses at malformed quoting. Source feeds mix ``\\"`` with ``""`` and contain truncated lines, so fields are
split here with built-in expressions, which still benefit from code generation.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    element_at,
    get,
    isnull,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    substring,
    when,
)

from sparkmarts.functions.text import split_list
from sparkmarts.operators.reshape import with_column_evaluated_once
from sparkmarts.sources.text import read_lines


@dataclass(frozen=True)
class CsvFormat:
    """The columns and dialect of a CSV feed.

    A field either contains no quotes and is read literally, or is fully quoted. In a quoted field, a doubled quote is
    a literal quote and ``escape`` escapes the next character. With ``quote=None``, lines split on every separator.

    Missing fields default to '' and extra fields are ignored, unless ``exact_width`` is set to reject such lines.
    """

    columns: Sequence[str]
    separator: str = ","
    quote: str | None = '"'
    escape: str | None = "\\"
    exact_width: bool = False

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read records from a CSV file or directory. Header lines are treated as data rows."""
        return self.parse(read_lines(spark, path))

    def parse(self, lines_df: DataFrame) -> DataFrame:
        """Replace the ``line`` column of a batch or streaming DataFrame with its parsed fields.

        Empty lines and lines with an unclosed or stray quote are dropped.
        """
        return self.examine(lines_df).filter(isnull("defect")).drop("line", "defect")

    def examine(self, lines_df: DataFrame) -> DataFrame:
        """Add each line's parsed fields and a ``defect`` code: 'empty', 'bad_quotes', 'field_count', or null."""
        records_df = with_column_evaluated_once(
            lines_df, "_fields", self._raw_fields(col("line"))
        )
        parse_error = (
            when(coalesce("line", lit("")) == "", "empty")
            .when(element_at("_fields", -1).endswith(self.separator), "bad_quotes")
            .when(
                lit(self.exact_width) & (size("_fields") != len(self.columns)),
                "field_count",
            )
        )
        fields = [
            coalesce(self._unquote(get("_fields", index)), lit("")).alias(name)
            for index, name in enumerate(self.columns)
        ]
        return records_df.select(
            *lines_df.columns, *fields, parse_error.alias("defect")
        )

    def _raw_fields(self, line: Column) -> Column:
        """Split a line into fields, keeping quotes. The last one ends in a separator only if the line is malformed."""
        if self.quote is None:
            return split_list(line, self.separator)
        separator, quote, escape = self._escaped_marks()
        # Possessive quantifiers keep matching time linear and stack depth constant, regardless of field length.
        escape_pattern = f"{quote}{quote}|{escape}." if escape else f"{quote}{quote}"
        field_pattern = f"{quote}(?:[^{quote}{escape}]++|{escape_pattern})*+{quote}|[^{quote}{separator}]*+"
        # At a malformed field, the final match consumes the rest of the line, including the separator appended here.
        terminated = concat(line, lit(self.separator))
        return regexp_extract_all(
            terminated,
            lit(f"(?s)((?:{field_pattern})(?={separator})|.++){separator}?"),
            1,
        )

    def _unquote(self, field: Column) -> Column:
        if self.quote is None:
            return field
        _, quote, escape = self._escaped_marks()
        unescaped = regexp_replace(
            substring(field, 2, length(field) - 2), f"(?s)[{quote}{escape}](.)", "$1"
        )
        return when(field.startswith(self.quote), unescaped).otherwise(field)

    def _escaped_marks(self) -> tuple[str, str, str]:
        escape = "" if self.escape in (None, self.quote) else self.escape
        return re.escape(self.separator), re.escape(self.quote), re.escape(escape)
