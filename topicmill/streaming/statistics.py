"""Running counts over the article stream."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    lit,
    unix_micros,
)

from topicmill.functions.dates import utc_date
from topicmill.operators.deliveries import delivered_body, delivered_documents
from topicmill.operators.terms import frequency_aggregates, term_occurrences, with_terms
from topicmill.sources.keyed_table import KeyedTable
from topicmill.sources.scratch import resolve_output_folder
from topicmill.streaming import batches

LATENESS_THRESHOLD = timedelta(hours=24)

_TERM_SCHEMA = (
    "term STRING, tf BIGINT, df BIGINT, first_seen TIMESTAMP, last_seen TIMESTAMP"
)
_DAY_KEYS = ("journal", "modified_on")
_DAY_COUNTS = ("n_deliveries", "n_withdrawn", "n_with_body", "n_late", "n_terms")


def term_stats_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table that ``stream_term_stats`` maintains in ``folder``."""

    def merge_stats(stats_df: DataFrame) -> DataFrame:
        return stats_df.groupBy("term").agg(
            F.sum("tf").alias("tf"),
            F.sum("df").alias("df"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )

    return KeyedTable(
        spark, f"{folder}/term_stats", _TERM_SCHEMA, ("term",), merge_stats
    )


def stream_term_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain term counts and first/last seen times across all delivered versions with a body.

    Term cardinality is unbounded, so batch counts are merged into a table instead of held in state.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_term_stats")

    def count_terms(batch_df: DataFrame) -> DataFrame:
        documents_df = with_terms(delivered_documents(batch_df, "modified_at"))
        occurrences_df = term_occurrences(documents_df, ["modified_at"])
        time_aggs = [
            F.min("modified_at").alias("first_seen"),
            F.max("modified_at").alias("last_seen"),
        ]
        return occurrences_df.groupBy("term").agg(*frequency_aggregates(), *time_aggs)

    stream = batches.read_delivery_stream(spark, data_dir)
    return batches.upsert_available(
        stream, folder, term_stats_table(spark, folder), count_terms
    )


def daily_intake_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table that ``stream_daily_intake`` maintains in ``folder``."""

    def get_latest_counts(running_counts_df: DataFrame) -> DataFrame:
        max_aggs = (F.max(name).alias(name) for name in _DAY_COUNTS)
        return running_counts_df.groupBy(*_DAY_KEYS).agg(*max_aggs)

    counts_ddl = ", ".join(f"{name} BIGINT" for name in _DAY_COUNTS)
    schema = f"journal STRING, modified_on DATE, {counts_ddl}"
    return KeyedTable(
        spark, f"{folder}/daily_intake", schema, _DAY_KEYS, get_latest_counts
    )


def stream_daily_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain delivery counts per journal and UTC modification date, including all late data."""
    folder = resolve_output_folder(spark, output_dir, "stream_daily_intake")
    delay_micros = unix_micros("received_at") - unix_micros("modified_at")
    deliveries_df = batches.read_delivery_stream(spark, data_dir).select(
        "journal",
        utc_date("modified_at").alias("modified_on"),
        col("content").isNull().alias("withdrawn"),
        (delay_micros > LATENESS_THRESHOLD // timedelta(microseconds=1)).alias("late"),
        delivered_body().alias("text"),
    )
    running_counts_df = (
        with_terms(deliveries_df)
        .withColumn("length", array_size("terms"))
        .groupBy(*_DAY_KEYS)
        .agg(
            count("*").alias("n_deliveries"),
            count_if("withdrawn").alias("n_withdrawn"),
            count("length").alias("n_with_body"),
            count_if("late").alias("n_late"),
            coalesce(F.sum("length"), lit(0)).alias("n_terms"),
        )
    )
    table = daily_intake_table(spark, folder)
    return batches.upsert_available(
        running_counts_df, folder, table, lambda df: df, "update"
    )
