"""Parse the lines of space-delimited files into ``code, text`` records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, size, struct, when

from topicmill.functions.arrays import with_pushdown_barrier
from topicmill.functions.delimited import unquote_field, is_blank, split_fields
from topicmill.operators.bounded import lookup_join
from topicmill.sources.scratch import materialize

LINE_KEYS = ("file_name", "line_no")
RECORD_WIDTH = 2


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return ``header_line_no, header_fields, accepted`` for each file.

    The header is the first non-blank line. A file without a header has 0 fields.
    """
    first_line_no = F.min(when(~is_blank(col("line")), col("line_no"))).alias("line_no")
    first_lines = materialize(
        lines.groupBy("file_name").agg(first_line_no), "first_lines"
    )
    candidates = lines.where(
        col("line_no") <= first_lines.agg(F.max("line_no")).scalar()
    )
    field_counts = candidates.select(
        *LINE_KEYS, size(split_fields("line")).alias("width")
    ).distinct()
    n_fields = coalesce("width", lit(0))
    return first_lines.join(field_counts, list(LINE_KEYS), "left").select(
        "file_name",
        col("line_no").alias("header_line_no"),
        n_fields.alias("header_fields"),
        (n_fields == RECORD_WIDTH).alias("accepted"),
    )


def parse_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Add header metadata, ``is_record`` and ``code, text, was_cut`` to deduplicated lines."""
    is_record = (
        col("accepted")
        & (col("line_no") > col("header_line_no"))
        & ~is_blank(col("line"))
    )
    record = struct(
        unquote_field(get("fields", 0)).alias("code"),
        unquote_field(get("fields", 1)).alias("text"),
        (size("fields") > RECORD_WIDTH).alias("was_cut"),
    )
    return (
        lookup_join(lines, headers, ["file_name"], spread_by="line_no")
        .withColumns({"is_record": is_record, "fields": split_fields("line")})
        .withColumn("record", with_pushdown_barrier(record))
        .select("*", "record.*")
        .drop("fields", "record")
    )


def parse_records(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return ``file_name, line_no, code, text, was_cut`` for each record in the accepted files.

    Fields are read by position, ignoring header names. Fields after the second are dropped and
    flagged by ``was_cut``, so unquoted text is truncated to its first word.
    """
    records = parse_lines(lines, headers).where("is_record")
    return records.select(*LINE_KEYS, "code", "text", "was_cut")
