"""Streaming ingestion of article files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from topicmill.operators.articles import FILE_KEYS
from topicmill.operators.deliveries import (
    delivered_body,
    missing_body_reason,
    latest_version_agg,
)
from topicmill.sources.keyed_table import KeyedTable
from topicmill.sources.scratch import cached, resolve_output_folder
from topicmill.streaming import batches

_BODY_SCHEMA = "delivery_id BIGINT, journal STRING, file_name STRING, modified_at TIMESTAMP, body STRING"
_CURRENT_SCHEMA = (
    "journal STRING, file_name STRING, delivery_id BIGINT, modified_at TIMESTAMP, "
    "withdrawn BOOLEAN, n_versions BIGINT, body STRING"
)


def stream_article_bodies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each delivery's body to the ``bodies`` table.

    Deliveries with content but no body are written to the ``quarantine`` table with a reason.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_article_bodies")
    metadata_cols = ["delivery_id", *FILE_KEYS, "modified_at"]

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        body_is_null = col("body").isNull()
        files_df = (
            batch_df.where(col("content").isNotNull())
            .withColumn("body", delivered_body())
            .withColumn("reason", when(body_is_null, missing_body_reason()))
            .withColumn("content", when(body_is_null, col("content")))
        )
        with cached(files_df):
            bodies_df = files_df.where(~body_is_null).select(*metadata_cols, "body")
            batches.append_batch(bodies_df, f"{folder}/bodies", batch_id)
            quarantine_df = files_df.where(body_is_null).select(
                *metadata_cols, "reason", "content"
            )
            batches.append_batch(quarantine_df, f"{folder}/quarantine", batch_id)

    batches.process_available(
        batches.read_delivery_stream(spark, data_dir), folder, route_batch
    )
    return batches.read_appended_batches(spark, f"{folder}/bodies", _BODY_SCHEMA)


def current_articles_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table that ``stream_current_articles`` maintains in ``folder``."""
    return KeyedTable(
        spark, f"{folder}/articles", _CURRENT_SCHEMA, FILE_KEYS, _get_latest_per_file
    )


def _get_latest_per_file(versions: DataFrame) -> DataFrame:
    latest_df = versions.groupBy(*FILE_KEYS).agg(
        latest_version_agg("withdrawn", "body").alias("newest"),
        F.sum("n_versions").alias("n_versions"),
    )
    return latest_df.select(*FILE_KEYS, "n_versions", "newest.*")


def stream_current_articles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest version of each delivered file, even if versions arrive out of order.

    Bodies are stored in the ``articles`` table rather than in streaming state.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_current_articles")

    def get_latest_in_batch(batch_df: DataFrame) -> DataFrame:
        derived_cols = {
            "withdrawn": col("content").isNull(),
            "n_versions": lit(1),
            "body": delivered_body(),
        }
        return _get_latest_per_file(batch_df.withColumns(derived_cols))

    stream = batches.read_delivery_stream(spark, data_dir)
    table = current_articles_table(spark, folder)
    return batches.upsert_available(stream, folder, table, get_latest_in_batch)
