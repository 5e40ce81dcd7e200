"""Collection tables, each stored as the Parquet file or folder ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from topicmill.sources import filesystem

SCHEMAS = {
    "article_lines": "journal STRING, file_name STRING, line_no INT, line STRING",
    "article_deliveries": (
        "delivery_id BIGINT, journal STRING, file_name STRING, "
        "modified_at TIMESTAMP, received_at TIMESTAMP, content STRING"
    ),
    "coded_lines": "file_name STRING, line_no INT, line STRING",
    "stopword_lines": "file_name STRING, line_no INT, line STRING",
    "abstracts": "doc_id BIGINT, code STRING, journal STRING, published DATE, text STRING",
    "documents": "doc_id BIGINT, text STRING",
    "run_settings": (
        "run_id BIGINT, route STRING, algorithm STRING, k INT, max_iterations INT, "
        "doc_concentration DOUBLE, topic_concentration DOUBLE, vocab_size INT, min_df INT, "
        "max_df DOUBLE, stopword_file STRING, checkpoint_interval INT"
    ),
}

# Tokenization costs far more per byte than Spark assumes. Below these per-core sizes, a table may
# have fewer row groups than cores, and its shuffle partitions are coalesced into too few tasks.
_SMALL_SCAN_BYTES_PER_CORE = 32 << 20
_SMALL_SHUFFLE_BYTES_PER_CORE = 1 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of a table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def create_table(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Write a new table with its declared schema and read it back. Fail if it already exists."""
    schema = StructType.fromDDL(SCHEMAS[name])
    df.to(schema).write.parquet(table_path(data_dir, name), mode="errorifexists")
    return read_table(df.sparkSession, data_dir, name)


def read_text_table(
    spark: SparkSession, data_dir: str, name: str, key: str
) -> DataFrame:
    """Read a table whose rows are expensive to process, with enough partitions to use all cores.

    Only small tables are repartitioned, by their unique ``key``; large ones have enough splits.
    """
    df = read_table(spark, data_dir, name)
    return _repartition_if_small(
        df, table_path(data_dir, name), _SMALL_SCAN_BYTES_PER_CORE, [key]
    )


def repartition_small_aggregate(
    df: DataFrame, data_dir: str, name: str, keys: Sequence[str]
) -> DataFrame:
    """Repartition an aggregate by its unique ``keys`` to use all cores if its source is small."""
    return _repartition_if_small(
        df, table_path(data_dir, name), _SMALL_SHUFFLE_BYTES_PER_CORE, keys
    )


def _repartition_if_small(
    df: DataFrame, path: str, bytes_per_core: int, keys: Sequence[str]
) -> DataFrame:
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    is_small = filesystem.size_in_bytes(spark, path) < n_cores * bytes_per_core
    return df.repartition(n_cores, *keys) if is_small else df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_bytes_per_batch: int
) -> DataFrame:
    """Read a table as a file stream, oldest file first, with its declared schema."""
    return stream_parquet(
        spark, table_path(data_dir, name), SCHEMAS[name], max_bytes_per_batch
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, max_bytes_per_batch: int
) -> DataFrame:
    """Read a Parquet file or folder as a stream, with effectively no file age limit."""
    # The file source requires a directory or glob, so use a glob that matches only this name.
    folder, separator, name = re.sub(
        r"([*?\[\]{},\\])", r"\\\1", path.rstrip("/")
    ).rpartition("/")
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_bytes_per_batch)
        .option("maxFileAge", "36500d")
        .parquet(f"{folder}{separator}{{{name}}}")
    )
