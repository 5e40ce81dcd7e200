"""Expressions for parsing and matching file paths and names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace, split_part, url_decode

_GLOB_PART = re.compile(r"\[[!^]?[^\]]+\]|\{[^{}]*\}|\\.|.", re.DOTALL)
_LITERAL_CHARACTER = r"[^*?\[\]{}\\]"


def decode_path(uri: Column | str) -> Column:
    """Percent-decode a file URI, preserving plus signs."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))


def folder_name(path: Column | str) -> Column:
    """Return the name of a file's parent directory."""
    return split_part(path, lit("/"), lit(-2))


def base_name(path: Column | str) -> Column:
    """Return the file name component of a path."""
    return split_part(path, lit("/"), lit(-1))


def is_hidden(file_name: Column) -> Column:
    """Check whether Spark's file readers would skip a file with this name."""
    return file_name.startswith("_") | file_name.startswith(".")


def matches_glob(name: Column, glob: str) -> Column:
    """Match a directory or file name against a glob with ``*``, ``?``, ``[a-z]`` and ``{a,b}``.

    A regular expression determines the match. The glob's prefix and suffix are also added as
    simple predicates, which can be pushed down to a Parquet scan to skip files and row groups.
    """
    condition = name.rlike(rf"(?s)\A{_glob_to_regex(glob)}\z")
    if prefix := re.match(f"{_LITERAL_CHARACTER}+", glob):
        condition &= name.startswith(prefix[0])
    elif leading_range := re.match(r"\[(\w)-(\w)\]", glob):
        condition &= (name >= leading_range[1]) & (
            name < chr(ord(leading_range[2]) + 1)
        )
    if suffix := re.search(rf"{_LITERAL_CHARACTER}+\Z", glob):
        condition &= name.endswith(suffix[0])
    return condition


def _glob_to_regex(glob: str) -> str:
    return "".join(_part_to_regex(part) for part in _GLOB_PART.findall(glob))


def _part_to_regex(part: str) -> str:
    if len(part) == 1:
        return {"*": ".*", "?": "."}.get(part, re.escape(part))
    if part.startswith("\\"):
        return re.escape(part[1])
    inner = part[1:-1]
    if part.startswith("{"):
        return f"(?:{'|'.join(map(_glob_to_regex, inner.split(',')))})"
    negated = inner[0] in "!^" and len(inner) > 1
    char_class = re.escape(inner[1:] if negated else inner).replace(r"\-", "-")
    return f"[{'^' if negated else ''}{char_class}]"
