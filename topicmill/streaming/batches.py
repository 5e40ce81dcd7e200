"""Shared source, trigger and idempotent sinks for the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from topicmill.operators.bounded import create_local_df
from topicmill.operators.deliveries import deduplicate_deliveries
from topicmill.session import default_options
from topicmill.sources import filesystem
from topicmill.sources.keyed_table import KeyedTable
from topicmill.sources.sinks import stage_and_commit_tables
from topicmill.sources.tables import stream_table

MAX_BYTES_PER_BATCH = 64 << 30

# Use RocksDB because the state holds every delivery ID seen and would outgrow the executor heaps.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

Transform = Callable[[DataFrame], DataFrame]


def read_delivery_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated stream of deliveries.

    No watermark is set, so late deliveries are never dropped. The state holds one ID per delivery.
    """
    stream = stream_table(spark, data_dir, "article_deliveries", MAX_BYTES_PER_BATCH)
    is_first_udf = arrow_udf(_is_first_in_batch, "boolean").asNondeterministic()
    return deduplicate_deliveries(stream.where(is_first_udf("delivery_id")))


def _is_first_in_batch(ids: pa.Array) -> pa.Array:
    """Flag each ID's first row in an Arrow batch, to avoid shuffling every duplicate to one task.

    Only the IDs are sent to Python; the file contents stay in the JVM.
    """
    is_first = np.zeros(len(ids), bool)
    is_first[np.unique(ids, return_index=True)[1]] = True
    return pa.array(is_first)


def process_available(
    stream: DataFrame,
    folder: str,
    handler: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Process all available data, calling ``handler`` on each micro-batch.

    A restart may replay the last batch with the same ID, so ``handler`` must be idempotent.
    """
    writer = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{folder}/stream_checkpoint")
        .trigger(availableNow=True)
        .foreachBatch(handler)
    )
    with default_options(stream.sparkSession, _ROCKSDB_STATE_STORE_CONF):
        query = writer.start()
    query.awaitTermination()


def drain_batch(batch_df: DataFrame) -> None:
    """Write a skipped batch to the no-op sink, since Spark must consume it to commit its state."""
    batch_df.write.format("noop").mode("append").save()


def append_batch(rows: DataFrame, table: str, batch_id: int) -> None:
    """Write a batch to its own table partition, overwriting any previous attempt."""
    stage_and_commit_tables({f"batch_id={batch_id}": rows}, table)


def read_appended_batches(
    spark: SparkSession, table: str, schema: StructType | str
) -> DataFrame:
    """Read all rows written to a table by ``append_batch``."""
    paths = [table] if filesystem.exists(spark, table) else []
    return spark.read.schema(schema).parquet(*paths).drop("batch_id")


def append_available(
    stream: DataFrame, folder: str, name: str, transform: Transform
) -> DataFrame:
    """Transform each batch, append it to the table ``name``, and return the full table."""
    spark = stream.sparkSession
    table = f"{folder}/{name}"
    process_available(
        stream,
        folder,
        lambda df, batch_id: append_batch(transform(df), table, batch_id),
    )
    empty_df = create_local_df(spark, [], stream.schema.toDDL())
    return read_appended_batches(spark, table, transform(empty_df).schema)


def upsert_available(
    stream: DataFrame,
    folder: str,
    table: KeyedTable,
    transform: Transform,
    mode: str = "append",
) -> DataFrame:
    """Transform each batch, upsert it as one table version, and return the full table."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.upsert(transform(batch_df), batch_id):
            drain_batch(batch_df)

    process_available(stream, folder, upsert_batch, mode)
    return table.read()
