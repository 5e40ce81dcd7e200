"""Exact deduplication with stateful streaming, implemented entirely in Spark SQL.

The first streaming query reduces each incoming document to its digest, id and location (file and
row index). The second stores the id and location of the first document seen for each digest in
RocksDB, with no expiry. When a digest repeats, both texts are read back from the source and
compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    current_timestamp,
    least,
    lit,
    pmod,
    regexp_replace,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from topicmill.errors import InvalidInput
from topicmill.llm.frames import (
    MaterializedTable,
    group_size,
    select_id_and_text,
    skew_join,
    join_wide_rows,
)
from topicmill.session import default_options
from topicmill.sources.scratch import ScratchTable, scratch_folder
from topicmill.sources.tables import stream_parquet
from topicmill.streaming.batches import (
    append_batch,
    process_available,
    read_appended_batches,
)

MAX_BYTES_PER_BATCH = 1 << 40
# Rows with the same digest are salted into slices of about _SLICE_ROWS for comparison.
# Slices grow beyond that size once their number reaches _MAX_SLICES.
_SLICE_ROWS, _MAX_SLICES = 64, 4096
_MAX_NAMED_FILES = 2000

_DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING"
_FINGERPRINTS_SCHEMA = (
    "digest BINARY, seen_at TIMESTAMP, doc_id BIGINT, file STRING, row BIGINT"
)
_DECISIONS_SCHEMA = f"{_FINGERPRINTS_SCHEMA}, first_id BIGINT, other_text STRING"
# All state stores on an executor share a single memory budget.
_BOUNDED_STATE_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true"
}

DigestFunction = Callable[[Column], Column]


def normalise_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with one space, treating null as an empty string."""
    return regexp_replace(coalesce(text, lit("")), r"\s(?:\s++|(?<! ))", " ")


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of a text's UTF-8 bytes."""
    return unhex(sha2(text, 256))


def deduplicate_stream(
    spark: SparkSession, source: str, folder: str, digest: DigestFunction = sha256
) -> DataFrame:
    """Ingest new Parquet files from ``source`` and report duplicates across all documents so far.

    State and decisions are stored in ``folder``, so later calls resume from the checkpoint, even
    after a crash. Source files must not be modified or moved, because the state references them.

    The result has ``doc_id``, ``keep_id`` (the smallest id with an equal text), ``group_size``,
    ``kept``, ``digest``, and ``first_id`` (the first document seen with that digest, which never
    changes). Texts are compared after ``normalise_whitespace``. Different texts are never grouped
    together, even if their digests collide.

    Null and empty texts are equal, and texts of any length are compared in full. Rows with a null
    id are dropped. Rows with duplicate ids are all counted and returned, and exactly one row per
    group is marked ``kept``. Other columns are not read, and an empty source yields no rows.
    """
    documents = stream_parquet(spark, source, _DOCUMENTS_SCHEMA, MAX_BYTES_PER_BATCH)
    fingerprints = documents.where(col("doc_id").isNotNull()).select(
        digest(normalise_whitespace(col("text"))).alias("digest"),
        current_timestamp().alias("seen_at"),
        "doc_id",
        *_place(),
    )
    writer = fingerprints.writeStream.option(
        "checkpointLocation", f"{folder}/source_checkpoint"
    )
    writer.trigger(availableNow=True).start(
        f"{folder}/fingerprints", "parquet"
    ).awaitTermination()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        _write_batch_decisions(batch, source, f"{folder}/decisions", batch_id)

    incoming = spark.readStream.schema(_FINGERPRINTS_SCHEMA).parquet(
        f"{folder}/fingerprints"
    )
    with default_options(spark, _BOUNDED_STATE_CONF):
        process_available(_with_digest_state(incoming), folder, process_batch, "update")
    return _build_duplicate_report(
        read_appended_batches(spark, f"{folder}/decisions", _DECISIONS_SCHEMA)
    )


def deduplicate_table(docs: DataFrame) -> DataFrame:
    """Run ``deduplicate_stream`` on a DataFrame, staging files and state in scratch space."""
    source = ScratchTable(select_id_and_text(docs), "documents")
    spark = docs.sparkSession
    report = deduplicate_stream(spark, source.path, scratch_folder(spark).path)
    source.discard()
    return report


def _place() -> list[Column]:
    """Return the file path and row index columns that locate a row.

    Slashes after the URI scheme are normalised, as they differ between streaming and batch reads.
    """
    file = regexp_replace("_metadata.file_path", "^([^:/]+):/+", "$1:/")
    return [file.alias("file"), col("_metadata.row_index").alias("row")]


def _with_digest_state(incoming: DataFrame) -> DataFrame:
    """Union the incoming fingerprints with the updated state of each of their digests.

    Partial aggregation means each task sends one state row per digest, regardless of duplicates.
    """
    occurrence = struct("seen_at", "doc_id", "file", "row")
    state = incoming.groupBy("digest").agg(
        F.min(occurrence).alias("first"), group_size()
    )
    return incoming.unionByName(state, allowMissingColumns=True)


def _write_batch_decisions(
    batch: DataFrame, source: str, table: str, batch_id: int
) -> None:
    """Write each incoming row's ``first_id``, plus its text as ``other_text`` on a hash collision."""
    staged = ScratchTable(batch, "batch")
    incoming = staged.rows.where(col("first").isNull()).drop("first", "group_size")
    state = staged.rows.where(col("group_size") > 1).select(
        "digest", "first", "group_size"
    )
    repeated_digests = MaterializedTable(state, "repeated")
    with_state = skew_join(incoming, repeated_digests, ["digest"], "left")

    is_candidate = (col("first.file") != col("file")) | (col("first.row") != col("row"))
    n_slices = least(ceil(col("group_size") / _SLICE_ROWS), lit(_MAX_SLICES))
    salted = with_state.where(is_candidate).withColumn(
        "slice", pmod(xxhash64("file", "row"), n_slices)
    )
    candidates = salted.select(
        "digest", "slice", "file", "row", lit(False).alias("is_first")
    )
    first_seen = salted.select("digest", "slice", "first.file", "first.row", lit(True))
    locations = MaterializedTable(candidates.union(first_seen.distinct()), "places")
    texts = MaterializedTable(_with_source_text(locations, source), "texts")
    if texts.n_rows != locations.n_rows:
        raise InvalidInput(
            f"{source} has lost documents that new ones must be compared with"
        )

    first_texts = texts.rows.where("is_first").select(
        "digest", "slice", col("text").alias("known")
    )
    pairs = texts.rows.where(~col("is_first")).join(
        first_texts.hint("merge"), ["digest", "slice"]
    )
    mismatches = pairs.where(col("text") != col("known"))
    collisions = MaterializedTable(
        mismatches.selectExpr("file", "row", "text AS other_text"), "collisions"
    )
    first_id = coalesce("first.doc_id", "doc_id").alias("first_id")
    decisions = with_state.join(collisions.for_join(), ["file", "row"], "left")
    append_batch(
        decisions.select(*incoming.columns, first_id, "other_text"), table, batch_id
    )
    for scratch in (staged, repeated_digests, locations, texts, collisions):
        scratch.discard()


def _with_source_text(locations: MaterializedTable, source: str) -> DataFrame:
    """Add the normalised text at each location, pruning other files when only a few are needed."""
    reader = locations.rows.sparkSession.read.schema(_DOCUMENTS_SCHEMA)
    docs = reader.parquet(source).select("text", *_place())
    files = [
        row.file
        for row in locations.rows.select("file").distinct().take(_MAX_NAMED_FILES + 1)
    ]
    if len(files) <= _MAX_NAMED_FILES:
        docs = docs.where(col("file").isin(files))
    joined = join_wide_rows(docs, locations, ["file", "row"])
    return joined.withColumn("text", normalise_whitespace(col("text")))


def _build_duplicate_report(decisions: DataFrame) -> DataFrame:
    """Group documents by first occurrence, separating hash collisions by their text."""
    keyed = decisions.withColumn("group", struct("first_id", "digest", "other_text"))
    row_key = struct("doc_id", "file", "row")
    groups = keyed.groupBy("group").agg(F.min(row_key).alias("keeper"), group_size())
    duplicate_groups = MaterializedTable(groups.where(col("group_size") > 1), "copied")
    canonical_key = coalesce("keeper", row_key)
    return skew_join(keyed, duplicate_groups, ["group"], "left").select(
        "doc_id",
        canonical_key["doc_id"].alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (canonical_key == row_key).alias("kept"),
        "digest",
        "first_id",
    )
