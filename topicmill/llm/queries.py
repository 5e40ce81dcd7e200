"""Jobs that run each operator on a directory of tables, using production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    octet_length,
    sha2,
)

from topicmill.llm import prefix_counts
from topicmill.llm.decontamination import find_overlap
from topicmill.llm.exact_duplicates import deduplicate_stream
from topicmill.llm.language import train_language_model
from topicmill.llm.near_duplicates import group_near_duplicates
from topicmill.llm.packing import pack_by_retrieval
from topicmill.llm.surrogates import replace_personal_data
from topicmill.llm.token_store import write_token_store
from topicmill.llm.tokenizer import read_tokenizer_definition
from topicmill.llm.toxicity import train_toxicity_model
from topicmill.llm.urls import ALLOW, BLOCK, UrlRule, classify_pages
from topicmill.sources import filesystem
from topicmill.sources.scratch import scratch_folder

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
}
KEY_SETTING = "spark.topicmill.surrogates.secret"
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS, END_ID = 2048, 1
URL_RULES = [
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
]

# A table below this size per core may be a single row group, which only one task would read.
_SMALL_BYTES_PER_CORE = 4 << 20
# Spark's default batches of thousands of rows use hundreds of MB when each row is a document.
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, using small batch sizes unless already configured.

    Evaluation is lazy, so the batch size settings must remain set on the session.
    """
    for option, value in _SMALL_BATCH_CONF.items():
        spark.conf.set(option, spark.conf.get(option, value))
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning small inputs to use all cores."""
    docs = read_table(spark, data_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    size = filesystem.size_in_bytes(spark, f"{data_dir}/documents.parquet")
    return (
        docs.repartition(n_cores, "doc_id")
        if size < n_cores * _SMALL_BYTES_PER_CORE
        else docs
    )


def assign_fold(n_folds: int) -> Column:
    """Assign each row to a fold based on the CRC32 of its ``doc_id``."""
    return crc32(col("doc_id").cast("string")) % n_folds


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the personal data in each document with surrogate values.

    Uses the session's ``spark.topicmill.surrogates.secret`` as the key, if set.
    """
    key = spark.conf.get(KEY_SETTING, "").encode()
    pseudonymised = replace_personal_data(read_documents(spark, data_dir), key or None)
    return pseudonymised.withColumn("n_replaced", F.size("replacements"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: overlap size, spans and matched items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_overlap(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding one third (``held_out``) from training."""
    docs = read_documents(spark, data_dir).withColumn("held_out", assign_fold(3) == 1)
    model = train_language_model(docs.where(~col("held_out")))
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack related documents into sequences and return the placement of each document piece."""
    docs = read_documents(spark, data_dir)
    definition = read_tokenizer_definition(BYTE_TOKENIZER)
    return pack_by_retrieval(docs, definition, END_ID, CONTEXT_TOKENS).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "score",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes, tokens, and characters that fit in the context window."""
    docs = read_documents(spark, data_dir)
    definition = read_tokenizer_definition(WORD_TOKENIZER)
    counts = col("prefix_counts")
    n_tokens = prefix_counts.total_tokens(counts)
    return prefix_counts.with_prefix_counts(docs, definition).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
        n_tokens.alias("n_tokens"),
        (n_tokens > CONTEXT_TOKENS).alias("over_limit"),
        prefix_counts.longest_prefix(counts, CONTEXT_TOKENS).alias("n_chars_fitting"),
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, then read it back and summarise each document."""
    docs = read_documents(spark, data_dir)
    definition = read_tokenizer_definition(WORD_TOKENIZER)
    store = write_token_store(
        docs, output_dir or scratch_folder(spark).path, definition, END_ID
    )
    return store.read().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents and flag the one to keep in each group."""
    return group_near_duplicates(read_documents(spark, data_dir))


def exact_duplicate_groups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group exact-duplicate documents. Pass a fixed ``output_dir`` to persist state across runs."""
    state_dir = output_dir or scratch_folder(spark).path
    report = deduplicate_stream(spark, f"{data_dir}/documents.parquet", state_dir)
    digest = lower(F.hex("digest")).alias("text_sha256")
    return report.select("doc_id", "keep_id", "group_size", "kept", digest)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding one fifth (``held_out``) from training."""
    docs = read_documents(spark, data_dir)
    held_out = assign_fold(5) == 0
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, links: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page by URL rule, falling back to the host link graph in ``links``."""
    return classify_pages(read_table(spark, data_dir, "pages"), URL_RULES, links)
