"""Tests for vocabularies, count vectors and saved corpora, on both the broadcast and join paths."""

import pytest
from pyspark.ml.feature import CountVectorizer

from tests.support import assert_same_table, collect_sorted
from topicmill.errors import InvalidInput
from topicmill.operators import vocabulary
from topicmill.operators.corpus import Corpus, prepare_corpus
from topicmill.operators.terms import count_terms, with_terms
from topicmill.plans import features, inputs
from topicmill.settings import VocabularyLimits
from topicmill.sources.tables import read_table

TEXTS = [
    "cell gene dose dose dose dose dose dose",
    "cell gene virus assay",
    "cell gene virus assay",
    "cell gene",
    "cell",
]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id BIGINT, text STRING")


@pytest.fixture(scope="module")
def counted(documents):
    return count_terms(with_terms(documents))


@pytest.mark.parametrize("max_broadcast", [1000, 0])
@pytest.mark.parametrize(
    "limits, expected",
    [
        (VocabularyLimits(-1, 1, 5), "dose cell gene assay virus"),
        (VocabularyLimits(9, 1, 0.8), "dose gene assay virus"),
        (VocabularyLimits(2, 2, 0.8), "gene assay"),
        (VocabularyLimits(9, 1, 1.0), "dose"),
        (VocabularyLimits(9, 3, 3), ""),
    ],
)
def test_build_vocabulary_applies_limits(
    counted, monkeypatch, limits, expected, max_broadcast
):
    monkeypatch.setattr(vocabulary, "MAX_BROADCAST_TERMS", max_broadcast)
    vocab = vocabulary.build_vocabulary(*counted, limits)
    assert collect_sorted(vocab.table.select("term_id", "term")) == list(
        enumerate(expected.split())
    )
    assert vocab.size == len(expected.split())


def test_zero_vector_counts_as_document(documents):
    corpus = prepare_corpus(documents, ["doc_id"], VocabularyLimits(-1, 1, 0.8))
    sizes = corpus.n_docs, corpus.vocabulary.size, corpus.n_nonzero, corpus.n_tokens
    assert sizes == (5, 4, 9, 14)
    assert collect_sorted(corpus.vectors.where("doc_id = 4")) == [(4, [], [], 0, 1)]


def test_vectorizer_recognizes_all_edge_case_terms(spark, awkward_dir):
    no_limits = VocabularyLimits(-1, 1, 10**6)
    corpus = prepare_corpus(
        inputs.read_abstracts(spark, awkward_dir), ["doc_id"], no_limits
    )
    assert corpus.vectors.where("n_unknown > 0").isEmpty()


def test_vocabulary_matches_mllib(spark, small_dir):
    tokenized_df = with_terms(inputs.read_abstracts(spark, small_dir))
    expected = (
        CountVectorizer(inputCol="terms", minDF=5, maxDF=0.1)
        .fit(tokenized_df)
        .vocabulary
    )
    actual = vocabulary.build_vocabulary(
        *count_terms(tokenized_df), VocabularyLimits(-1, 5, 0.1)
    )
    assert sorted(actual.local["term"].to_pylist()) == sorted(expected)


def test_join_and_broadcast_paths_produce_same_vectors(spark, awkward_dir, monkeypatch):
    broadcast_corpus = inputs.build_abstract_corpus(spark, awkward_dir, "code")
    monkeypatch.setattr(vocabulary, "MAX_BROADCAST_TERMS", 3)
    joined_corpus = inputs.build_abstract_corpus(spark, awkward_dir, "code")
    assert joined_corpus.vocabulary.local is None
    assert joined_corpus.n_tokens == broadcast_corpus.n_tokens
    assert_same_table(joined_corpus.vectors, broadcast_corpus.vectors)


def test_prepared_corpus_can_be_reloaded(spark, tiny_dir, awkward_dir, tmp_path):
    with pytest.raises(InvalidInput):
        Corpus.load(spark, str(tmp_path))
    features.prepare_article_corpus(spark, tiny_dir, str(tmp_path))
    expected = features.prepare_article_corpus(spark, awkward_dir, str(tmp_path)).drop(
        "vocab_size"
    )
    corpus = Corpus.load(spark, str(tmp_path))
    assert_same_table(corpus.vectors.select(expected.columns), expected)
    assert_same_table(
        corpus.vocabulary.table,
        inputs.build_article_vocabulary(spark, awkward_dir).table,
    )


def test_documents_table_has_expected_corpus_statistics(spark, small_dir):
    corpus = prepare_corpus(read_table(spark, small_dir, "documents"), ["doc_id"])
    sizes = corpus.n_docs, corpus.vocabulary.size, corpus.n_nonzero, corpus.n_tokens
    assert sizes == (1000, 8752, 131_046, 186_341)
