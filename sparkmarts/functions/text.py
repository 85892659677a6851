"""Column expressions for strings. In this module, "space" means U+0020 only."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_substr,
    split,
    trim,
    upper,
    when,
)

from sparkmarts.functions.columns import ColumnOrName, as_column

# Words are delimited only by a space, tab, line feed, carriage return or form feed.
WORD_PATTERN = r"[^ \t\n\r\f]+"


def words(text: ColumnOrName) -> Column:
    """Split ``text`` into an array of words, preserving case and punctuation."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def has_text(text: ColumnOrName) -> Column:
    """Return whether ``text`` contains a non-space character. Null input returns null."""
    return trim(text) != ""


def trim_upper(text: ColumnOrName) -> Column:
    """Trim surrounding spaces and convert to uppercase."""
    return upper(trim(text))


def split_list(text: ColumnOrName, separator: str = ",") -> Column:
    """Split a delimited string without trimming items or dropping empty ones."""
    return split(text, re.escape(separator))


def list_items(text: ColumnOrName, separator: str = ",") -> Column:
    """Split on a single-character separator, trimming spaces from each item and dropping empty items."""
    escaped_sep = re.escape(separator)
    return regexp_extract_all(
        text, lit(f"[^{escaped_sep} ](?:[^{escaped_sep}]*[^{escaped_sep} ])?"), 0
    )


def cast_matching(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    """Cast strings that fully match ``pattern`` to ``data_type``. Return null on a mismatch or overflow.

    ``try_cast`` alone is more permissive (padding, exponents, excess digits) and incurs an exception per invalid value.
    """
    text = as_column(text)
    return when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))


def lenient_int(text: ColumnOrName) -> Column:
    """Parse ASCII digits as a 32-bit integer, allowing a sign and surrounding spaces. Return null if invalid."""
    return cast_matching(text, " *[+-]?[0-9]+ *", "int")


def first_number(text: ColumnOrName) -> Column:
    """Extract the first sequence of ASCII digits as a 32-bit integer. Return null if there is none or on overflow."""
    return regexp_substr(text, lit("[0-9]+")).try_cast("int")


def first_letters(text: ColumnOrName) -> Column:
    """Extract the first sequence of ASCII letters and convert it to uppercase. Return '' if there is none."""
    return upper(regexp_extract(text, "[A-Za-z]+", 0))
