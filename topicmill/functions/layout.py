"""Expressions for parsing article files into lines and ``====``-delimited sections."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    get,
    lit,
    regexp_extract_all,
    split,
    substr,
    when,
)

# File format: "==== Front ... ==== Body ... ==== Refs ...". Section 0 precedes the first marker.
SECTION_MARKER = "===="
BODY_SECTION = 2
BODY_HEADING = "Body"
BIBLIOGRAPHY_HEADING = "Refs"

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def split_sections(content: Column | str) -> Column:
    """Split content on section markers without trimming; m markers yield m + 1 sections."""
    return split(content, SECTION_MARKER)


def extract_section(content: Column | str, index: int = BODY_SECTION) -> Column:
    """Return the section at ``index`` regardless of its heading, or null if out of range."""
    return get(split(content, SECTION_MARKER, index + 2), index)


def split_lines(content: Column) -> Column:
    """Split file content into lines, stripping the byte-order mark and LF, CRLF or CR endings.

    A trailing line terminator does not add an empty line, and an empty file yields no lines.
    """
    has_bom = content.startswith(_BYTE_ORDER_MARK)
    text = when(has_bom, substr(content, lit(2))).otherwise(content)
    return regexp_extract_all(text, lit(r"(?!\z)([^\r\n]*)(?:\r\n?|\n|\z)"), 1)


def join_lines(lines: Column | str) -> Column:
    """Join an array of lines into a single space-separated string."""
    return array_join(lines, " ")
