"""Ingestion jobs that parse raw file lines into documents and audit malformed files."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from topicmill.errors import InvalidInput, InvalidSettings
from topicmill.functions.paths import base_name, folder_name
from topicmill.operators.articles import (
    FILE_KEYS,
    assemble_documents,
    explode_sections,
    with_layout_status,
)
from topicmill.operators.coded import LINE_KEYS, parse_file_headers, parse_lines
from topicmill.operators.deliveries import delivered_lines
from topicmill.operators.ranking import assign_dense_ids
from topicmill.plans import inputs
from topicmill.session import run_concurrently
from topicmill.sources.files import Paths
from topicmill.sources.scratch import materialize, resolve_output_folder
from topicmill.sources.sinks import write_table
from topicmill.sources.tables import create_table, read_table

LINE_TABLES = ("article_lines", "coded_lines", "stopword_lines")

_SOURCE_COLUMNS = {
    "journal": "string",
    "file_name": "string",
    "line_no": "int",
    "code": "string",
}


def import_files(
    spark: SparkSession, paths: Paths, data_dir: str, table: str
) -> DataFrame:
    """Create one of a collection's line tables from files, folders or globs.

    Files are keyed by name (articles by folder and name), so these keys must be unique.
    """
    if table not in LINE_TABLES:
        raise InvalidSettings(f"table must be one of {LINE_TABLES}, not {table!r}")
    lines = (
        inputs.scan_text_lines(spark, paths)
        .withColumnRenamed("file_name", "path")
        .withColumns({"journal": folder_name("path"), "file_name": base_name("path")})
    )
    keys = FILE_KEYS if table == "article_lines" else ("file_name",)
    path_counts = (
        lines.where(col("line_no") == 1).groupBy(*keys).agg(count("*").alias("n_paths"))
    )
    if duplicate := path_counts.where(col("n_paths") > 1).first():
        raise InvalidInput(
            f"{duplicate.n_paths} files would share the name {duplicate.file_name!r}"
        )
    return create_table(lines, data_dir, table)


def scan_delivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered lines of all delivered files, excluding hidden files.

    ``inputs.scan_text_lines`` reads the same lines from a file, folder or glob.
    """
    return delivered_lines(inputs.read_deliveries(spark, data_dir))


def assemble_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each article file's deduplicated lines in order, separated by spaces."""
    return assemble_documents(read_table(spark, data_dir, "article_lines")).drop(
        "n_rows"
    )


def article_bodies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract each article's body and write the result to the ``bodies`` table."""
    bodies = inputs.read_articles(spark, data_dir).withColumnRenamed("text", "body")
    return write_table(
        bodies, resolve_output_folder(spark, output_dir, "article_bodies"), "bodies"
    )


def article_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per article section, so sections other than the body can be modelled."""
    return explode_sections(assemble_articles(spark, data_dir))


def coded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the code and text of each record in delimited files with a two-field header.

    ``inputs.scan_coded_files`` reads the same records from plain files.
    """
    return inputs.read_records(spark, data_dir)


def load_corpus(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    routes: Sequence[str] = (inputs.ARTICLES, inputs.CODED),
) -> DataFrame:
    """Write the raw documents of the given routes to the ``documents`` table.

    Within each route, ``doc_id`` is a zero-based sequence ordered by the source key columns. The
    source columns are retained for lineage.
    """
    if not routes:
        raise InvalidSettings("at least one route is needed")
    sources = {
        route: inputs.read_table_documents(spark, data_dir, route) for route in routes
    }

    def assign_doc_ids(route: str) -> DataFrame:
        df = assign_dense_ids(sources[route].rows, sources[route].keys, "doc_id")
        columns = [
            col(name) if name in df.columns else lit(None).cast(dtype).alias(name)
            for name, dtype in _SOURCE_COLUMNS.items()
        ]
        return df.select(lit(route).alias("route"), "doc_id", *columns, "text")

    documents = reduce(
        DataFrame.unionByName, run_concurrently(spark, assign_doc_ids, sources)
    )
    return write_table(
        documents, resolve_output_folder(spark, output_dir, "load_corpus"), "documents"
    )


def article_layout_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count files by journal and body status: valid, missing, wrong section, truncated or empty.

    The names of invalid files are written to the ``faulty_files`` table.
    """
    files = with_layout_status(
        assemble_documents(read_table(spark, data_dir, "article_lines"))
    )
    duplicate_count = (col("n_rows") - col("n_lines")).alias("n_repeated_rows")
    audit_df = materialize(
        files.select(*FILE_KEYS, "status", duplicate_count), "verdicts"
    )
    invalid_files = audit_df.where(col("status") != "ok").select(*FILE_KEYS, "status")
    write_table(
        invalid_files,
        resolve_output_folder(spark, output_dir, "article_layout_audit"),
        "faulty_files",
    )
    return audit_df.groupBy("journal", "status").agg(
        count("*").alias("n_files"), F.sum("n_repeated_rows").alias("n_repeated_rows")
    )


def coded_file_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each delimited file's header and count incomplete or truncated records.

    The raw lines of rejected files, truncated records and records with no text are written to the
    ``quarantine`` table.
    """
    lines = read_table(spark, data_dir, "coded_lines")
    is_record = col("is_record")
    audit_flags = {
        "n_records": is_record,
        "n_no_code": is_record & col("code").isNull(),
        "n_no_text": is_record & col("text").isNull(),
        "n_cut": is_record & col("was_cut"),
    }
    reason = (
        when(~col("accepted"), "rejected_file")
        .when(col("n_no_text"), "no_text")
        .when(col("n_cut"), "cut")
    )
    audit_df = (
        parse_lines(lines.distinct(), parse_file_headers(lines))
        .withColumns(audit_flags)
        .withColumn("reason", reason)
        .withColumn("line", when(col("reason").isNotNull(), col("line")))
        .select(*LINE_KEYS, "header_fields", "accepted", *audit_flags, "reason", "line")
    )
    audit_df = materialize(audit_df, "verdicts")
    quarantined = audit_df.where(col("reason").isNotNull()).select(
        *LINE_KEYS, "reason", "line"
    )
    write_table(
        quarantined,
        resolve_output_folder(spark, output_dir, "coded_file_audit"),
        "quarantine",
    )
    return (
        audit_df.groupBy("file_name", "header_fields", "accepted")
        .agg(
            count("*").alias("n_lines"),
            *(count_if(name).alias(name) for name in audit_flags),
        )
        .select("file_name", "n_lines", "header_fields", "accepted", *audit_flags)
    )
