"""Tests for EM and online LDA: parity with dense NumPy references and MLlib, and fit invariants."""

from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark import Broadcast
from pyspark.ml.clustering import LDA
from pyspark.sql.functions import col

from tests.support import assert_same_table, to_pandas, session_options
from topicmill.errors import InvalidInput
from topicmill.operators import bounded
from topicmill.operators.corpus import prepare_corpus
from topicmill.operators.lda import em, grouped, kernels, passes
from topicmill.operators.lda.em import EmTrainer
from topicmill.operators.lda.kernels import digamma
from topicmill.operators.lda.matrix import SmallTermMatrix
from topicmill.operators.lda.model import TopicModel
from topicmill.operators.lda.online import in_mini_batch
from topicmill.operators.lda.training import fit_topics
from topicmill.operators.lda.transfer import refresh_topics
from topicmill.operators.terms import with_terms
from topicmill.operators.vectors import vectorizer
from topicmill.plans import inputs
from topicmill.settings import (
    COMPACT_VOCABULARY,
    WELL_SEPARATED_LDA,
    LdaSettings,
    OnlineSchedule,
)
from topicmill.sources import scratch

EM = LdaSettings(k=3, max_iterations=3)
ONLINE = replace(
    EM, algorithm="online", schedule=OnlineSchedule(offset=1, batch_fraction=0.4)
)


@pytest.fixture(scope="module")
def corpus(spark, awkward_dir):
    return inputs.build_abstract_corpus(spark, awkward_dir)


def dense_counts(vectors_df, n_terms):
    rows = vectors_df.orderBy("doc_id").collect()
    counts = np.zeros((len(rows), n_terms))
    for i, row in enumerate(rows):
        counts[i, row.term_ids] = row.counts
    return counts


def values(matrix):
    return np.array([row.weights for row in matrix.table.orderBy("term_id").collect()])


def initial_term_counts(corpus, settings):
    return values(
        fit_topics(corpus, replace(settings, max_iterations=0)).model.term_counts
    )


def test_digamma():
    euler = 0.5772156649015329
    expected = [
        -euler,
        -euler - 2 * np.log(2),
        sum(1 / n for n in range(1, 100)) - euler,
    ]
    assert digamma(np.array([1.0, 0.5, 100.0])) == pytest.approx(expected, abs=1e-9)


def test_em_matches_dense_reference(corpus):
    settings = replace(
        EM, max_iterations=13, doc_concentration=1.7, topic_concentration=1.3
    )
    counts = dense_counts(corpus.vectors, corpus.vocabulary.size)
    term_topic = initial_term_counts(corpus, settings)
    doc_topic = np.outer(counts.sum(axis=1), np.full(3, 1 / 3))
    for _ in range(13):
        scores = ((term_topic + 0.3) / (term_topic + 0.3).sum(axis=0))[None] * (
            doc_topic + 0.7
        )[:, None]
        soft_counts = counts[:, :, None] * scores / scores.sum(axis=2, keepdims=True)
        term_topic = soft_counts.sum(axis=0)
        doc_topic = soft_counts.sum(axis=1)
    shares = (doc_topic + 0.7) / (doc_topic + 0.7).sum(axis=1, keepdims=True)
    probabilities = shares @ ((term_topic + 0.3) / (term_topic + 0.3).sum(axis=0)).T

    fit = fit_topics(corpus, settings)
    assert values(fit.model.term_counts) == pytest.approx(term_topic, rel=1e-9)
    log_likelihood = (counts * np.log(probabilities)).sum()
    assert fit.avg_log_likelihood == pytest.approx(log_likelihood / len(counts))


def test_online_matches_dense_reference(corpus):
    posterior = initial_term_counts(corpus, ONLINE)
    prior = 1 / 3
    fraction = 0.4 + 1 / corpus.n_docs
    for iteration in range(3):
        batch_df = corpus.vectors.where(
            in_mini_batch(corpus.keys, iteration, fraction, ONLINE.seed)
        )
        exp_elog_beta, sufficient_stats = (
            np.exp(digamma(posterior) - digamma(posterior.sum(axis=0))),
            0,
        )
        for counts in dense_counts(batch_df, corpus.vocabulary.size):

            def compute_soft_counts(
                mixture, counts=counts, exp_elog_beta=exp_elog_beta
            ):
                scores = exp_elog_beta * np.exp(digamma(mixture + prior))
                return counts[:, None] * scores / scores.sum(axis=1, keepdims=True)

            mixture = np.full(3, counts.sum() / 3)
            while True:
                mixture, prev_mixture = (
                    compute_soft_counts(mixture).sum(axis=0),
                    mixture,
                )
                if np.abs(mixture - prev_mixture).mean() < 1e-3:
                    break
            sufficient_stats = sufficient_stats + compute_soft_counts(mixture)
        step_size = (2 + iteration) ** -0.51
        scale = corpus.n_docs / np.ceil(fraction * corpus.n_docs)
        posterior = (1 - step_size) * posterior + step_size * (
            prior + scale * sufficient_stats
        )
    model = fit_topics(corpus, ONLINE).model
    assert values(model.term_counts) == pytest.approx(posterior, rel=1e-8)


@pytest.mark.parametrize("n_batches", [1, 3, 5])
def test_consecutive_mini_batches_include_each_document_once(spark, n_batches):
    predicates = [in_mini_batch(["id"], i, 1 / n_batches, 7) for i in range(n_batches)]
    counts_df = spark.range(20_000).select(
        sum(pred.cast("int") for pred in predicates).alias("n")
    )
    assert counts_df.distinct().collect() == [(1,)]


@pytest.mark.parametrize(
    "settings",
    [LdaSettings("em", 2, 20, doc_concentration=1.1), LdaSettings("online", 2, 20)],
    ids=["em", "online"],
)
def test_recovers_synthetic_topics(spark, settings):
    true_topics = [
        [f"{stem}{letter}" for letter in "abcde"] for stem in ("north", "south")
    ]
    texts = [
        (
            n,
            " ".join(
                f"{term} " * (5 + (n + j) % 5)
                for j, term in enumerate(true_topics[n % 2])
            ),
        )
        for n in range(200)
    ]
    synthetic_corpus = prepare_corpus(
        spark.createDataFrame(texts, "doc_id BIGINT, text STRING"), ["doc_id"]
    )
    fitted_topics = fit_topics(synthetic_corpus, settings).model.top_terms(5).collect()
    assert sorted(sorted(row.terms) for row in fitted_topics) == true_topics


def test_em_log_likelihood_is_no_worse_than_mllib(spark, tiny_dir):
    tiny_corpus = inputs.build_abstract_corpus(spark, tiny_dir)
    features_df = vectorizer(tiny_corpus.vocabulary).transform(
        with_terms(inputs.read_abstracts(spark, tiny_dir))
    )
    baseline = (
        LDA(k=20, maxIter=10, optimizer="em", seed=1)
        .fit(features_df)
        .trainingLogLikelihood()
    )
    actual = (
        fit_topics(tiny_corpus, LdaSettings()).avg_log_likelihood * tiny_corpus.n_docs
    )
    assert baseline <= actual == pytest.approx(baseline, rel=0.03)


@pytest.mark.parametrize("settings", [EM, ONLINE], ids=["em", "online"])
class TestBothAlgorithms:
    def test_fit_depends_on_seed_but_not_partitioning(
        self, corpus, settings, monkeypatch
    ):
        expected = values(fit_topics(corpus, settings).model.term_counts)
        monkeypatch.setattr(passes, "MIN_ENTRIES_PER_TASK", 1e-6)
        repartitioned = replace(corpus, vectors=corpus.vectors.repartition(5))
        assert values(
            fit_topics(repartitioned, settings).model.term_counts
        ) == pytest.approx(expected)
        reseeded = fit_topics(corpus, replace(settings, seed=1))
        assert values(reseeded.model.term_counts) != pytest.approx(expected)

    def test_distributed_model_matches_broadcast_model(
        self, spark, corpus, settings, monkeypatch
    ):
        broadcast_fit = fit_topics(corpus, settings)
        monkeypatch.setattr(bounded, "MAX_LOCAL_CELLS", 10)
        with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            distributed_fit = fit_topics(corpus, settings)
            assert not isinstance(distributed_fit.model.term_counts, SmallTermMatrix)
            assert distributed_fit.avg_log_likelihood == pytest.approx(
                broadcast_fit.avg_log_likelihood
            )
            assert_same_table(
                distributed_fit.model.describe_topics(),
                broadcast_fit.model.describe_topics(),
            )
            assert_same_table(
                distributed_fit.model.infer(corpus.vectors),
                broadcast_fit.model.infer(corpus.vectors),
            )

    def test_save_and_load_preserves_scores(
        self, spark, awkward_dir, settings, tmp_path
    ):
        abstracts_df = inputs.read_abstracts(spark, awkward_dir)
        prepared = prepare_corpus(abstracts_df, ["doc_id"], extra_stopwords=["wave"])
        model = fit_topics(prepared, settings).model
        with pytest.raises(InvalidInput):
            TopicModel.load(spark, str(tmp_path))
        model.save(str(tmp_path))
        scored_df = TopicModel.load(spark, str(tmp_path)).transform(
            abstracts_df.repartition(3)
        )
        assert_same_table(scored_df, model.infer(prepared.vectors))

    def test_resumed_fit_matches_uninterrupted_fit(self, corpus, settings, tmp_path):
        settings = replace(settings, max_iterations=5, checkpoint_interval=2)
        fit_topics(corpus, settings, str(tmp_path), stop_after=4)
        (tmp_path / "iteration-00000004" / "_manifest.json").unlink()
        resumed = fit_topics(corpus, settings, str(tmp_path))
        uninterrupted = fit_topics(corpus, settings)
        assert (resumed.resumed_from, resumed.iterations) == (2, 5)
        assert resumed.avg_log_likelihood == pytest.approx(
            uninterrupted.avg_log_likelihood
        )
        assert_same_table(
            resumed.model.describe_topics(), uninterrupted.model.describe_topics()
        )


def test_store_documents_deletes_previous_copy_and_preserves_corpus(corpus):
    trainer, files = (
        EmTrainer.from_random_start(corpus, EM),
        corpus.vectors.inputFiles()[:1],
    )
    for iteration in (1, 2):
        trainer.run_to(iteration).store_documents()
        files += trainer.documents().inputFiles()[:1]
    assert [Path(urlparse(uri).path).exists() for uri in files] == [True, False, True]


def test_large_fit_matches_small_fit_without_replaying_iterations(
    spark, corpus, monkeypatch, tmp_path
):
    settings = replace(EM, max_iterations=4, checkpoint_interval=3)
    small_fit = fit_topics(corpus, settings)
    monkeypatch.setattr(em, "MAX_REPLAYED_ENTRIES", 0)
    sc, active_counts = spark.sparkContext, []
    active = []
    real_broadcast = sc.broadcast
    real_destroy = Broadcast.destroy

    def track_broadcast(value):
        active.append(real_broadcast(value))
        active_counts.append(len(active))
        return active[-1]

    monkeypatch.setattr(sc, "broadcast", track_broadcast)
    monkeypatch.setattr(
        Broadcast, "destroy", lambda bc: active.remove(bc) or real_destroy(bc)
    )
    repartitioned = replace(corpus, vectors=corpus.vectors.repartition(3))
    large_fit = fit_topics(repartitioned, settings, str(tmp_path))
    assert max(active_counts) == 1 and not active
    expected = values(small_fit.model.term_counts)
    assert values(large_fit.model.term_counts) == pytest.approx(expected, rel=1e-9)
    assert large_fit.avg_log_likelihood == pytest.approx(
        small_fit.avg_log_likelihood, rel=1e-9
    )
    columns = corpus.vectors.columns
    assert_same_table(
        large_fit.trainer.documents(columns), small_fit.trainer.documents(columns)
    )


@pytest.mark.parametrize(
    "max_entries, n_tables", [(10**9, 0), (0, 3)], ids=["small", "large"]
)
def test_refresh_needs_no_initialization_pass(
    corpus, monkeypatch, max_entries, n_tables
):
    old_model = fit_topics(corpus, EM).model
    counts = dense_counts(corpus.vectors, corpus.vocabulary.size)
    weights = values(old_model.term_weights)
    scores = weights[None]
    for _ in range(1 + EM.max_iterations):
        soft_counts = counts[:, :, None] * scores / scores.sum(axis=2, keepdims=True)
        term_topic = soft_counts.sum(axis=0) + EM.term_prior - 1
        scores = (
            term_topic
            / term_topic.sum(axis=0)
            * (soft_counts.sum(axis=1) + EM.doc_prior - 1)[:, None]
        )

    calls = []
    real_scratch_folder = scratch.scratch_folder
    monkeypatch.setattr(
        scratch,
        "scratch_folder",
        lambda spark: calls.append(spark) or real_scratch_folder(spark),
    )
    monkeypatch.setattr(em, "MAX_REPLAYED_ENTRIES", max_entries)
    new_model = refresh_topics(old_model, corpus, EM)
    assert len(calls) == n_tables
    assert values(new_model.term_counts) == pytest.approx(
        soft_counts.sum(axis=0), rel=1e-9
    )


def test_clearing_cache_mid_fit_does_not_change_result(spark, corpus):
    cached_corpus = replace(corpus, vectors=corpus.vectors.alias("held").cache())
    trainer = EmTrainer.from_random_start(cached_corpus, EM).run_to(2)
    spark.catalog.clearCache()
    expected = values(fit_topics(corpus, EM).model.term_counts)
    assert values(trainer.run_to(3).term_counts) == pytest.approx(expected)


@pytest.mark.parametrize(
    "max_entries", [10**6, 60, 0], ids=["apart", "mixed", "together"]
)
def test_per_group_fit_matches_independent_fits(
    spark, awkward_dir, monkeypatch, max_entries
):
    monkeypatch.setattr(grouped, "MAX_ENTRIES_PER_TASK", max_entries)
    articles_df = inputs.read_articles(spark, awkward_dir)
    topics_df = grouped.fit_topics_per_group(
        articles_df, "journal", COMPACT_VOCABULARY, EM
    )
    assert set(to_pandas(topics_df).journal) == {"Acta (B)", "acta", "Jöurnal", "Bits"}
    for journal in ("acta", "Bits"):
        in_journal = col("journal") == journal
        journal_corpus = prepare_corpus(
            articles_df.where(in_journal), ["file_name"], COMPACT_VOCABULARY
        )
        expected_df = fit_topics(journal_corpus, EM).model.describe_topics()
        assert_same_table(
            topics_df.where(in_journal).select(expected_df.columns), expected_df
        )


def test_well_separated_lda_weights_documents_equally_at_any_corpus_size(corpus):
    inflated_corpus = replace(corpus, n_docs=10**12)
    posterior = values(
        fit_topics(inflated_corpus, WELL_SEPARATED_LDA).model.term_counts
    )
    frequencies = corpus.vocabulary.local["tf"].to_numpy()
    assert (posterior - WELL_SEPARATED_LDA.term_prior).sum(axis=1) == pytest.approx(
        frequencies
    )
    assert posterior == pytest.approx(
        values(fit_topics(corpus, WELL_SEPARATED_LDA).model.term_counts)
    )


def test_inference_warns_on_non_convergence():
    batch = kernels.DocumentBatch(
        np.array([2]), np.array([0, 1]), np.array([50.0, 40.0])
    )
    settings = kernels.InferenceSettings(0.1, max_steps=2, tolerance=1e-9)
    with pytest.warns(UserWarning, match="did not converge"):
        kernels.infer_document_counts(
            batch, [np.array([[0.6, 0.4], [0.4, 0.6]])], settings
        )


@pytest.mark.parametrize("settings", [EM, ONLINE], ids=["em", "online"])
def test_fit_destroys_all_broadcasts(spark, corpus, settings, monkeypatch):
    sc = spark.sparkContext
    active = []
    real_broadcast = sc.broadcast
    real_destroy = Broadcast.destroy
    monkeypatch.setattr(
        sc, "broadcast", lambda v: active.append(real_broadcast(v)) or active[-1]
    )
    monkeypatch.setattr(
        Broadcast, "destroy", lambda bc: active.remove(bc) or real_destroy(bc)
    )
    fit = fit_topics(corpus, settings)
    assert (fit.avg_log_likelihood is None) == (settings is ONLINE) and not active
