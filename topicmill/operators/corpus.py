"""A corpus prepared for model fitting: a vocabulary and materialized count vectors."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log
from pyspark.sql.types import StructType

from topicmill.errors import EmptyCorpus
from topicmill.operators.terms import drop_missing_text, term_stats, with_terms
from topicmill.operators.vectors import count_vectors
from topicmill.operators.vocabulary import (
    VOCABULARY_SCHEMA,
    Vocabulary,
    build_vocabulary,
)
from topicmill.settings import TOPIC_VOCABULARY, VocabularyLimits
from topicmill.sources import filesystem
from topicmill.sources.scratch import cached, materialize
from topicmill.sources.sinks import write_tables


@dataclass(frozen=True)
class Corpus:
    """Documents represented as count vectors over a shared vocabulary.

    Attributes:
        vectors: one row per document, read from a stored table.
        keys: the columns that identify a document.
        vocabulary: the terms, with their statistics over the training documents.
        n_docs: the number of training documents, including those with no terms.
        extra_stopwords: stopwords removed in addition to the English list.
    """

    vectors: DataFrame
    keys: tuple[str, ...]
    vocabulary: Vocabulary
    n_docs: int
    extra_stopwords: frozenset[str] = frozenset()

    @cached_property
    def n_nonzero(self) -> int:
        """The number of distinct (document, vocabulary term) pairs."""
        return self.vocabulary.total("df")

    @cached_property
    def n_tokens(self) -> int:
        """The total number of occurrences of vocabulary terms."""
        return self.vocabulary.total("tf")

    def where(self, condition: Column) -> Corpus:
        """Return a copy with filtered vectors, used to select the training documents."""
        return replace(self, vectors=self.vectors.where(condition))

    def require_terms(self) -> Corpus:
        """Return this corpus, or raise ``EmptyCorpus`` if it has no documents or no terms."""
        require_terms(self.vocabulary, self.n_docs)
        return self

    def store(self, folder: str | None = None) -> Corpus:
        """Write the corpus and return a copy backed by the written vectors.

        With ``folder``, it can be reopened by ``load``. Otherwise vectors go to a scratch table.
        """
        if folder is None:
            return replace(self, vectors=materialize(self.vectors, "vectors"))
        manifest = {
            "keys": self.keys,
            "n_docs": self.n_docs,
            "vocab_size": self.vocabulary.size,
            "extra_stopwords": sorted(self.extra_stopwords),
            "vector_schema": self.vectors.schema.jsonValue(),
        }
        tables = {"vectors": self.vectors, "vocabulary": self.vocabulary.table}
        return replace(
            self, vectors=write_tables(tables, folder, manifest=manifest)["vectors"]
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Corpus:
        """Load a corpus written by ``store``."""
        manifest = filesystem.require_manifest(spark, folder, "vector_schema", "corpus")
        schema = StructType.fromJson(manifest["vector_schema"])
        terms = spark.read.schema(VOCABULARY_SCHEMA).parquet(f"{folder}/vocabulary")
        return cls(
            vectors=spark.read.schema(schema).parquet(f"{folder}/vectors"),
            keys=tuple(manifest["keys"]),
            vocabulary=Vocabulary.from_table(terms, manifest["vocab_size"]),
            n_docs=manifest["n_docs"],
            extra_stopwords=frozenset(manifest["extra_stopwords"]),
        )

    def one_topic_log_likelihood(self) -> float:
        """Return the log-likelihood of the corpus under a unigram model."""
        per_term = col("tf") * log(col("tf") / self.n_tokens)
        return self.vocabulary.table.agg(F.sum(per_term)).first()[0]


def require_terms(vocabulary: Vocabulary, n_docs: int) -> None:
    """Raise ``EmptyCorpus`` if there are no documents or no terms."""
    if n_docs == 0:
        raise EmptyCorpus("the input holds no documents to learn from")
    if vocabulary.size == 0:
        raise EmptyCorpus(
            f"the vocabulary is empty: no term of {n_docs} documents is within min_df and max_df"
        )


def prepare_corpus(
    documents: DataFrame,
    keys: Sequence[str],
    limits: VocabularyLimits = TOPIC_VOCABULARY,
    extra_stopwords: Iterable[str] = (),
    *,
    learn_from: Column | None = None,
    folder: str | None = None,
) -> Corpus:
    """Clean and tokenize each document once, build a vocabulary and store the count vectors.

    Args:
        documents: ``text`` and the ``keys`` that identify it. Other columns are passed through.
        learn_from: optional filter for the documents used to build the vocabulary. All documents
            are still vectorized.
        folder: where to save the corpus for later runs.
    """
    stopwords = frozenset(extra_stopwords)
    with cached(with_terms(drop_missing_text(documents), stopwords)) as tokenized:
        training_docs = tokenized if learn_from is None else tokenized.where(learn_from)
        n_docs = training_docs.count()
        vocabulary = build_vocabulary(term_stats(training_docs), n_docs, limits)
        vectors = count_vectors(tokenized, vocabulary)
        return Corpus(vectors, tuple(keys), vocabulary, n_docs, stopwords).store(folder)
