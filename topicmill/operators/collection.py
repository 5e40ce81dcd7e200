"""The stored article collection and its term statistics, updated incrementally from deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, spark_partition_id, struct, when

from topicmill.operators.articles import FILE_KEYS
from topicmill.operators.bounded import lookup_join
from topicmill.operators.deliveries import (
    delivered_body,
    deduplicate_deliveries,
    latest_version_agg,
)
from topicmill.operators.terms import (
    drop_missing_text,
    term_and_document_counts,
    with_terms,
)
from topicmill.sources.keyed_table import FIRST_VERSION, KeyedTable
from topicmill.sources.scratch import cached

# A deleted file is kept as a tombstone (null body), so an older version cannot restore it.
_FILE_SCHEMA = (
    "journal STRING, file_name STRING, modified_at TIMESTAMP, delivery_id BIGINT, "
    "in_first_load BOOLEAN, body STRING"
)
_STATS_SCHEMA = "term STRING, tf BIGINT, df BIGINT"


def collection_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of article files in a job's folder."""
    return KeyedTable(
        spark, f"{folder}/collection", _FILE_SCHEMA, FILE_KEYS, _get_latest_per_file
    )


def statistics_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of term and document frequencies, whose versions track the collection's."""
    return KeyedTable(
        spark, f"{folder}/term_stats", _STATS_SCHEMA, ("term",), _sum_per_term
    )


def _get_latest_per_file(versions: DataFrame) -> DataFrame:
    latest = versions.groupBy(*FILE_KEYS).agg(
        latest_version_agg("body").alias("newest"),
        bool_or("in_first_load").alias("in_first_load"),
    )
    return latest.select(*FILE_KEYS, "in_first_load", "newest.*")


def _sum_per_term(counts: DataFrame) -> DataFrame:
    sums = counts.groupBy("term").agg(F.sum("tf").alias("tf"), F.sum("df").alias("df"))
    return sums.where((col("tf") != 0) | (col("df") != 0))


def load_collection(collection: KeyedTable, bodies: DataFrame) -> None:
    """Write ``journal, file_name, text`` as the initial version, unless one already exists."""
    collection.create(
        bodies.select(
            *FILE_KEYS,
            lit(None).cast("timestamp").alias("modified_at"),
            lit(None).cast("bigint").alias("delivery_id"),
            lit(True).alias("in_first_load"),
            col("text").alias("body"),
        )
    )


def apply_deliveries(collection: KeyedTable, deliveries: DataFrame) -> None:
    """Insert, update and delete files in one new version, writing only the changed files.

    Idempotent: a delivery is applied only if it is newer than the stored version. The latest
    deliveries are selected using only their keys, and bodies are extracted only for those.
    """
    version_key = struct("modified_at", "delivery_id")
    stored = collection.read().where(col("delivery_id").isNotNull())
    latest_ids = (
        deliveries.groupBy(*FILE_KEYS)
        .agg(latest_version_agg().alias("rank"))
        .join(
            stored.select(*FILE_KEYS, version_key.alias("stored_rank")),
            list(FILE_KEYS),
            "left",
        )
        .where(col("stored_rank").isNull() | (col("rank") > col("stored_rank")))
        .select("rank.delivery_id")
    )
    latest = lookup_join(
        deliveries, latest_ids, ["delivery_id"], spread_by=spark_partition_id()
    )
    changes = deduplicate_deliveries(latest).select(
        *FILE_KEYS,
        "modified_at",
        "delivery_id",
        lit(False).alias("in_first_load"),
        delivered_body().alias("body"),
    )
    with cached(changes):
        if not changes.isEmpty():
            collection.upsert(changes, collection.version() + 1)


def read_current_files(collection: KeyedTable) -> DataFrame:
    """Return ``journal, file_name, delivery_id, origin, body``, excluding deleted files."""
    origin = (
        when(col("delivery_id").isNull(), "kept")
        .when(col("in_first_load"), "updated")
        .otherwise("inserted")
    )
    active_files = collection.read().where(col("body").isNotNull())
    return active_files.select(
        *FILE_KEYS, "delivery_id", origin.alias("origin"), "body"
    )


def update_statistics(statistics: KeyedTable, collection: KeyedTable) -> None:
    """Incrementally update the statistics to the collection's current version.

    The initial load is counted in full, once. After that only changed files are tokenized:
    their old counts are subtracted and their new counts added.
    """
    statistics.create(
        term_and_document_counts(
            with_terms(_select_texts(collection.read(FIRST_VERSION)))
        )
    )
    from_version = statistics.version()
    to_version = collection.version()
    if from_version == to_version:
        return
    changed_keys = collection.changed_keys(from_version, to_version)

    def read_changed_texts(version: int, sign: int) -> DataFrame:
        files = collection.read(version).join(
            changed_keys, list(FILE_KEYS), "left_semi"
        )
        return _select_texts(files).withColumn("sign", lit(sign))

    texts = (
        read_changed_texts(from_version, -1)
        .union(read_changed_texts(to_version, 1))
        .hint("rebalance")
    )
    counts = term_and_document_counts(with_terms(texts), ["sign"])
    deltas = counts.withColumns(
        {name: col(name) * col("sign") for name in ("tf", "df")}
    )
    statistics.upsert(_sum_per_term(deltas), to_version)


def _select_texts(files: DataFrame) -> DataFrame:
    return drop_missing_text(files.select(col("body").alias("text")))
