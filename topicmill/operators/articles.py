"""Assemble article files from their lines and extract sections and bodies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    get,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from topicmill.errors import InvalidSettings
from topicmill.functions import layout
from topicmill.functions.arrays import with_pushdown_barrier
from topicmill.functions.paths import matches_glob
from topicmill.functions.text import first_word, word_count
from topicmill.operators.terms import drop_missing_text

FILE_KEYS = ("journal", "file_name")


def select_files(df: DataFrame, pattern: str) -> DataFrame:
    """Filter to rows whose ``journal/file_name`` path matches a glob pattern."""
    globs = pattern.split("/")
    if len(globs) != 2:
        raise InvalidSettings(
            f"a path pattern must read 'journal/file', not {pattern!r}"
        )
    journal_matches, file_matches = (
        matches_glob(col(key), glob) for key, glob in zip(FILE_KEYS, globs)
    )
    return df.where(journal_matches & file_matches)


def assemble_documents(lines: DataFrame) -> DataFrame:
    """Concatenate each file's lines in order: ``journal, file_name, content, n_lines, n_rows``.

    Rows are deduplicated before the shuffle, so a group is never larger than the resulting
    article. ``n_rows`` still includes the duplicates.
    """
    files = lines.groupBy(*FILE_KEYS).agg(
        sort_array(collect_set(struct("line_no", "line"))).alias("lines"),
        count("*").alias("n_rows"),
    )
    return files.select(
        *FILE_KEYS,
        layout.join_lines("lines.line").alias("content"),
        size("lines").cast("bigint").alias("n_lines"),
        "n_rows",
    )


def extract_bodies(files: DataFrame) -> DataFrame:
    """Replace ``content`` with the article body as ``text``, dropping files without a body."""
    bodies = files.withColumn(
        "text", with_pushdown_barrier(layout.extract_section("content"))
    )
    return drop_missing_text(bodies.drop("content"))


def explode_sections(files: DataFrame) -> DataFrame:
    """Return one row per file and section, with ``section_no, heading, n_words, text``."""
    sections = posexplode(layout.split_sections("content")).alias("section_no", "text")
    return files.select(*FILE_KEYS, sections).select(
        *FILE_KEYS,
        "section_no",
        first_word("text").alias("heading"),
        word_count("text").alias("n_words"),
        "text",
    )


def with_layout_status(files: DataFrame) -> DataFrame:
    """Add ``status``: ``ok``, or the reason the body cannot be correctly extracted by position."""
    sections = files.withColumn("sections", layout.split_sections("content"))
    body, next_section = (
        get("sections", layout.BODY_SECTION + offset) for offset in (0, 1)
    )
    status = (
        when(body.isNull(), "no_body")
        .when(~_has_heading(body, layout.BODY_HEADING), "wrong_section")
        .when(~_has_heading(next_section, layout.BIBLIOGRAPHY_HEADING), "cut_short")
        .when(~body.rlike(r"\S\s+\S"), "empty_body")
        .otherwise("ok")
    )
    return sections.withColumn("status", status).drop("sections")


def _has_heading(section: Column, heading: str) -> Column:
    """Check whether a section's first word is ``heading``; null if the section is missing."""
    return section.rlike(rf"\A\s*{heading}(?!\S)")
