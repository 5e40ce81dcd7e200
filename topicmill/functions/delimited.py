"""Expressions for parsing space-delimited lines.

Spark's CSV parser does not report a line's field count, which both header validation and the
audit need, so fields are extracted with regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    when,
)

# Inside double quotes, \" and \\ are escape sequences; any other backslash is literal.
_QUOTED_TEXT = r'(?:[^"\\]+|\\["\\]?)*+'
_ESCAPE = r'\\(["\\])'


def split_fields(line: Column | str) -> Column:
    """Split a line into fields, keeping quotes. An unclosed quote runs to the end of the line."""
    field_pattern = rf' ((?:"{_QUOTED_TEXT})?[^ ]*)'
    return regexp_extract_all(concat(lit(" "), line), lit(field_pattern), 1)


def unquote_field(field: Column) -> Column:
    """Unquote and unescape a field, returning null if it is empty or missing."""
    unquoted = regexp_replace(
        regexp_extract(field, f'"({_QUOTED_TEXT})', 1), _ESCAPE, "$1"
    )
    return (
        when(field.isin("", '"') | field.startswith('""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only ASCII whitespace."""
    return ~line.rlike(r"\S")
