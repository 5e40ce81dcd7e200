"""Readers that load job input documents from the collection's tables or from files."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from topicmill.errors import InvalidInput, InvalidSettings
from topicmill.operators.articles import FILE_KEYS, assemble_documents, extract_bodies
from topicmill.operators.coded import (
    LINE_KEYS,
    RECORD_WIDTH,
    parse_file_headers,
    parse_records,
)
from topicmill.operators.corpus import Corpus, prepare_corpus
from topicmill.operators.deliveries import deduplicate_deliveries
from topicmill.operators.lines import number_lines
from topicmill.operators.stopwords import collect_stopwords
from topicmill.operators.terms import count_terms, drop_missing_text, with_terms
from topicmill.operators.vocabulary import Vocabulary, build_vocabulary
from topicmill.settings import TOPIC_VOCABULARY
from topicmill.sources.files import Paths, scan_article_files, scan_lines
from topicmill.sources.scratch import materialize
from topicmill.sources.tables import (
    repartition_small_aggregate,
    read_table,
    read_text_table,
    table_path,
)

log = logging.getLogger(__name__)

# An input route defines the document granularity: an article file's body, a record, or a line.
ARTICLES = "articles"
CODED = "coded"
LINES = "lines"

DOC_KEYS = ("doc_id",)
HOLD_OUT_EVERY = 5
_MAX_REJECTED_FILES_LOGGED = 5


@dataclass(frozen=True)
class DocumentSource:
    """Raw documents with their key columns, source description and input paths."""

    rows: DataFrame
    keys: tuple[str, ...]
    source: str = ""
    paths: Paths = ()


def is_held_out(id_column: str) -> Column:
    """Return a predicate that selects every fifth document ID for the held-out test set."""
    return col(id_column) % HOLD_OUT_EVERY == 0


def extract_article_bodies(lines: DataFrame) -> DataFrame:
    """Return ``journal, file_name, text`` for each file in ``lines`` that has a body."""
    return extract_bodies(assemble_documents(lines).select(*FILE_KEYS, "content"))


def read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``journal, file_name, text`` for each article in the collection that has a body."""
    bodies = extract_article_bodies(read_table(spark, data_dir, "article_lines"))
    return repartition_small_aggregate(bodies, data_dir, "article_lines", FILE_KEYS)


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``file_name, line_no, code, text, was_cut`` for each record in the delimited files."""
    lines = read_table(spark, data_dir, "coded_lines")
    distinct_lines = repartition_small_aggregate(
        lines.distinct(), data_dir, "coded_lines", LINE_KEYS
    )
    return parse_records(distinct_lines, parse_file_headers(lines))


def read_coded_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``file_name, line_no, code, text`` for records with non-null text."""
    return drop_missing_text(read_records(spark, data_dir).drop("was_cut"))


def read_abstracts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read ``doc_id, text`` and the given columns for abstracts with non-null text."""
    abstracts = read_text_table(spark, data_dir, "abstracts", "doc_id")
    return drop_missing_text(abstracts).select("doc_id", *columns, "text")


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate the article deliveries."""
    deliveries = deduplicate_deliveries(
        read_table(spark, data_dir, "article_deliveries")
    )
    return repartition_small_aggregate(
        deliveries, data_dir, "article_deliveries", ["delivery_id"]
    )


def extra_stopwords(spark: SparkSession, data_dir: str) -> frozenset[str]:
    """Return the lowercased words from all of the collection's stop-word files."""
    return collect_stopwords(read_table(spark, data_dir, "stopword_lines"))


def build_article_vocabulary(spark: SparkSession, data_dir: str) -> Vocabulary:
    """Build the same vocabulary as ``build_article_corpus`` without the cost of vectorization."""
    stats, n_docs = count_terms(
        with_terms(read_articles(spark, data_dir)), TOPIC_VOCABULARY.min_df
    )
    return build_vocabulary(stats, n_docs, TOPIC_VOCABULARY)


def build_article_corpus(spark: SparkSession, data_dir: str) -> Corpus:
    """Build the article corpus with the default vocabulary limits."""
    return prepare_corpus(read_articles(spark, data_dir), FILE_KEYS)


def build_abstract_corpus(spark: SparkSession, data_dir: str, *columns: str) -> Corpus:
    """Build the abstract corpus with the given columns and the default vocabulary limits."""
    return prepare_corpus(read_abstracts(spark, data_dir, *columns), DOC_KEYS)


def read_table_documents(
    spark: SparkSession, data_dir: str, route: str
) -> DocumentSource:
    """Read a route's documents from the collection's tables."""
    if route == ARTICLES:
        documents = read_articles(spark, data_dir)
        keys = FILE_KEYS
    elif route == CODED:
        documents = read_coded_texts(spark, data_dir)
        keys = LINE_KEYS
    elif route == LINES:
        lines = read_table(spark, data_dir, "article_lines").distinct()
        documents = lines.withColumnRenamed("line", "text")
        keys = (*FILE_KEYS, "line_no")
    else:
        raise _unknown_route_error(route)
    source_path = table_path(
        data_dir, "coded_lines" if route == CODED else "article_lines"
    )
    return DocumentSource(documents, keys, f"{route} of {data_dir}", source_path)


def read_file_documents(
    spark: SparkSession, paths: Paths, route: str
) -> DocumentSource:
    """Read a route's documents from files, folders or globs."""
    if route == ARTICLES:
        documents = extract_bodies(scan_article_files(spark, paths))
        keys = ("path",)
    elif route == CODED:
        documents = drop_missing_text(scan_coded_files(spark, paths))
        keys = LINE_KEYS
    elif route == LINES:
        documents = scan_text_lines(spark, paths).withColumnRenamed("line", "text")
        keys = LINE_KEYS
    else:
        raise _unknown_route_error(route)
    return DocumentSource(documents, keys, f"{route} of {paths}", paths)


def _unknown_route_error(route: str) -> InvalidSettings:
    return InvalidSettings(
        f"route must be {ARTICLES!r}, {CODED!r} or {LINES!r}, not {route!r}"
    )


def scan_text_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read text files as ``file_name, line_no, line``, where ``file_name`` is the full path."""
    return number_lines(scan_lines(spark, paths))


def scan_coded_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read space-delimited files with a header as ``file_name, line_no, code, text``.

    Files whose header does not have exactly two fields are skipped with a warning. Raises
    ``InvalidInput`` if every file is rejected.
    """
    lines = scan_text_lines(spark, paths)
    headers = materialize(parse_file_headers(lines), "headers")
    rejected = headers.where(~col("accepted"))
    if sample_files := [
        row.file_name for row in rejected.take(_MAX_REJECTED_FILES_LOGGED)
    ]:
        message = f"{rejected.count()} file(s) lack a header of {RECORD_WIDTH} fields: {sample_files}"
        if headers.where("accepted").isEmpty():
            raise InvalidInput(message)
        log.warning("%s; they are left out", message)
    return parse_records(lines, headers).drop("was_cut")


def scan_stopwords(
    spark: SparkSession, paths: Paths | None, extra_words: Iterable[str] = ()
) -> frozenset[str]:
    """Return the lowercased stop words from the files in ``paths``, if any, and ``extra_words``."""
    file_stopwords = (
        collect_stopwords(scan_lines(spark, paths)) if paths else frozenset()
    )
    return file_stopwords.union(word.lower() for word in extra_words)
