"""A fitted topic model, with topic summaries, inference and persistence."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, collect_list, sort_array, struct

from topicmill.operators.lda.em import term_probabilities
from topicmill.operators.lda.kernels import MAX_INFERENCE_STEPS, InferenceSettings
from topicmill.operators.lda.matrix import SmallTermMatrix, TermMatrix, sum_rows
from topicmill.operators.lda.online import (
    geometric_means,
    variational_inference_settings,
)
from topicmill.operators.lda.passes import with_shares, with_topic_counts
from topicmill.operators.terms import drop_missing_text, with_terms
from topicmill.operators.vectors import count_vectors
from topicmill.operators.vocabulary import VOCABULARY_SCHEMA, Vocabulary
from topicmill.settings import (
    EM,
    MIXTURE_TOLERANCE,
    LdaSettings,
    OnlineSchedule,
    validate_top_n,
)
from topicmill.sources import filesystem
from topicmill.sources.sinks import write_tables

TOP_TERMS = 10


@dataclass(frozen=True)
class TopicModel:
    """A fitted LDA model, including the vocabulary and settings needed to apply it to raw text.

    Attributes:
        term_counts: term-topic matrix of expected counts (EM) or posterior parameters (online).
            Normalizing a column to sum to 1 gives that topic's term weights.
    """

    vocabulary: Vocabulary
    term_counts: TermMatrix
    settings: LdaSettings
    extra_stopwords: frozenset[str] = frozenset()

    @cached_property
    def term_weights(self) -> TermMatrix:
        """The term counts, normalized to sum to 1 within each topic."""
        totals = self.term_counts.totals
        return self.term_counts.apply(lambda rows: rows / totals)

    def describe_topics(self, top_n: int = TOP_TERMS) -> DataFrame:
        """Return ``topic, rank, term, weight`` for the top terms, normalized over the whole topic."""
        validate_top_n(top_n, self.term_counts.width)
        top_terms = broadcast(self.term_weights.leaders(top_n))
        joined_df = self.vocabulary.table.join(top_terms, "term_id")
        return joined_df.select("topic", "rank", "term", "weight")

    def top_terms(self, top_n: int = TOP_TERMS) -> DataFrame:
        """Return ``topic, terms``, with each topic's top terms as an array ordered by rank."""
        ranked = sort_array(collect_list(struct("rank", "term")))
        return (
            self.describe_topics(top_n)
            .groupBy("topic")
            .agg(ranked["term"].alias("terms"))
        )

    def export(self, matrix: TermMatrix) -> DataFrame:
        """Export ``term_counts`` or ``term_weights`` as ``topic, term_id, term, tf, weight``."""
        joined_df = matrix.cells().join(
            self.vocabulary.lookup("term_id", "term", "tf"), "term_id"
        )
        return joined_df.select("topic", "term_id", "term", "tf", "weight")

    def weight_lookup(self) -> DataFrame:
        """Return a ``term_id, term, weights`` lookup table, with a broadcast hint if it is small."""
        lookup_df = self.term_weights.table.join(
            self.vocabulary.lookup("term_id", "term"), "term_id"
        )
        can_broadcast = (
            isinstance(self.term_weights, SmallTermMatrix)
            and self.vocabulary.local is not None
        )
        return broadcast(lookup_df) if can_broadcast else lookup_df

    def infer(self, vectors: DataFrame, keep_vectors: bool = False) -> DataFrame:
        """Add topic ``shares`` to count vectors. Documents with no known terms get uniform shares."""
        return with_shares(vectors, *self._inference, keep_vectors)

    def vectorize(self, documents: DataFrame) -> DataFrame:
        """Replace raw ``text`` with a count vector, using the same preprocessing as in training."""
        tokenized = with_terms(drop_missing_text(documents), self.extra_stopwords)
        return count_vectors(tokenized, self.vocabulary)

    def transform(self, documents: DataFrame) -> DataFrame:
        """Replace raw ``text`` with ``n_tokens, n_unknown, shares``."""
        return self.infer(self.vectorize(documents))

    def with_log_likelihood(self, vectors: DataFrame) -> DataFrame:
        """Add each document's ``log_likelihood`` under its inferred topic mixture."""
        factors, inference = self._inference
        inferred = with_topic_counts(vectors, [factors], inference, vectors.columns)
        scoring_settings = InferenceSettings(inference.smoothing)
        scored = with_topic_counts(
            inferred, [self.term_weights], scoring_settings, vectors.columns
        )
        return scored.drop("topic_counts")

    @cached_property
    def _inference(self) -> tuple[TermMatrix, InferenceSettings]:
        doc_prior = self.settings.doc_prior
        if self.settings.algorithm == EM:
            inference = InferenceSettings(
                doc_prior - 1,
                max_steps=MAX_INFERENCE_STEPS,
                tolerance=MIXTURE_TOLERANCE,
            )
            return (
                term_probabilities(self.term_counts, self.settings.term_prior),
                inference,
            )
        return geometric_means(self.term_counts), variational_inference_settings(
            doc_prior, MIXTURE_TOLERANCE
        )

    def save(self, path: str) -> None:
        """Write the topics, vocabulary, priors and stop words to the directory at ``path``."""
        terms = self.vocabulary.table.join(self.term_counts.table, "term_id")
        priors = {
            "doc_concentration": self.settings.doc_prior,
            "topic_concentration": self.settings.term_prior,
        }
        manifest = {
            "lda": asdict(self.settings) | priors,
            "vocab_size": self.vocabulary.size,
            "extra_stopwords": sorted(self.extra_stopwords),
        }
        write_tables({"terms": terms}, path, manifest=manifest)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TopicModel:
        """Load a model written by ``save``."""
        manifest = filesystem.require_manifest(spark, path, "lda", "topic model")
        saved = manifest["lda"]["schedule"]
        defaults = asdict(OnlineSchedule())
        schedule = OnlineSchedule(
            **{name: saved[name] for name in defaults if name in saved}
        )
        settings = LdaSettings(**manifest["lda"] | {"schedule": schedule})
        vocab_size = manifest["vocab_size"]
        schema = f"{VOCABULARY_SCHEMA}, weights ARRAY<DOUBLE>"
        terms = spark.read.schema(schema).parquet(f"{path}/terms")
        return cls(
            Vocabulary.from_table(terms.drop("weights"), vocab_size),
            sum_rows(
                terms.select("term_id", "weights"),
                vocab_size,
                settings.k,
                max_rows_per_term=1,
            ),
            settings,
            frozenset(manifest["extra_stopwords"]),
        )
