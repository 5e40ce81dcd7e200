"""Line numbers for text files that were read in splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from topicmill.operators.bounded import lookup_join
from topicmill.sources.scratch import materialize

_SPLIT_KEYS = ("file_name", "split_start")


def number_lines(scanned_df: DataFrame) -> DataFrame:
    """Convert ``scan_lines`` output to ``file_name, line_no, line``, with one-based line numbers.

    Each split's offset comes from the line counts of the preceding splits, which avoids sorting
    the file. The lines are materialized first because a rescan could use different split boundaries.
    """
    lines_df = materialize(scanned_df, "lines")
    cumulative_window = Window.partitionBy("file_name").orderBy("split_start")
    first_line_no = F.sum("n_lines").over(cumulative_window) - col("n_lines") + 1
    offsets_df = (
        lines_df.groupBy(*_SPLIT_KEYS)
        .agg(count("*").alias("n_lines"), F.min("position").alias("first_position"))
        .select(*_SPLIT_KEYS, (first_line_no - col("first_position")).alias("shift"))
    )
    line_no = (col("position") + col("shift")).alias("line_no")
    return lookup_join(lines_df, offsets_df, _SPLIT_KEYS, "position").select(
        "file_name", line_no, "line"
    )
