"""Deliveries: inserts, updates and deletes (null content) of whole article files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode, size, struct, when

from topicmill.functions.arrays import with_pushdown_barrier
from topicmill.functions.layout import extract_section, join_lines, split_lines
from topicmill.functions.paths import is_hidden


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate by ID. Streams keep all IDs in state, so duplicates may arrive at any time."""
    return deliveries.dropDuplicates(["delivery_id"])


def delivered_lines(deliveries: DataFrame) -> DataFrame:
    """Explode non-hidden files into ``delivery_id, line_no, journal, file_name, line`` rows."""
    lines = posexplode(split_lines(col("content"))).alias("position", "line")
    return (
        deliveries.where(~is_hidden(col("file_name")))
        .select("delivery_id", "journal", "file_name", lines)
        .withColumn("line_no", col("position") + 1)
        .select("delivery_id", "line_no", "journal", "file_name", "line")
    )


def delivered_body() -> Column:
    """Extract the body; null if the file is deleted, hidden, empty or has too few markers."""
    body = extract_section(join_lines(split_lines(col("content"))))
    return when(~is_hidden(col("file_name")), body)


def missing_body_reason() -> Column:
    """Return the reason a delivery with non-null content has no body."""
    return (
        when(is_hidden(col("file_name")), "hidden_file")
        .when(size(split_lines(col("content"))) == 0, "empty_file")
        .otherwise("too_few_markers")
    )


def delivered_documents(deliveries: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``delivery_id``, ``columns`` and the body as ``text`` from deliveries with a body."""
    body = with_pushdown_barrier(delivered_body()).alias("text")
    return deliveries.select("delivery_id", *columns, body).where(
        col("text").isNotNull()
    )


def latest_version_agg(*columns: Column | str) -> Column:
    """Aggregate to the ``modified_at, delivery_id`` and given columns of a file's latest version.

    Versions are ordered by ``modified_at``, then ``delivery_id``, regardless of arrival order.
    """
    return F.max(struct("modified_at", "delivery_id", *columns))
