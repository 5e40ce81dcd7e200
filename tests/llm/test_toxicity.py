"""Test compression-based toxicity scoring: held-out accuracy, long texts, duplicates, edge cases."""

import random
import zlib

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    read_column_by_id,
    documents,
    random_words,
    table,
)
from topicmill.llm import queries
from topicmill.llm.toxicity import WINDOW_WORDS, train_toxicity_model

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"
# Synthetic placeholders for insults.
INSULTS = ["zarf", "quug", "vexx"]
VOCABULARY = random_words("vocabulary", 3000)


def make_text(seed, n_insults, n_words=100):
    rng = random.Random(seed)
    words = rng.choices(VOCABULARY, k=n_words) + rng.choices(INSULTS, k=n_insults)
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    """Train on data with edge cases, where a third of the rows are near-duplicate toxic texts."""
    rows = [(n, make_text(n, 3 * (n % 5 == 0))) for n in range(100, 500)]
    labels = [(n, int(n % 5 == 0)) for n in range(100, 500)]
    rows += [(n, f"{make_text(0, 0)} zarf {n}") for n in range(500, 700)]
    labels += [(n, 1) for n in range(500, 700)]
    labels += [
        (1, 1),
        (2, 0),
        (4, 0),
        (4, 0),
        (5, None),
        (6, 0),
        (6, 1),
        (None, 1),
        (99, 1),
    ]
    return train_toxicity_model(
        documents(spark, rows + EDGE_CASE_ROWS), table(spark, labels, LABELS_SCHEMA)
    )


def test_accuracy_on_held_out_documents(spark, medium_dir):
    labels = read_column_by_id(medium_dir, "labels", "toxic")
    scored = collect_by_id(queries.toxicity_scores(spark, medium_dir))
    assert scored.keys() == read_column_by_id(medium_dir, column="lang").keys()
    for doc_id, row in scored.items():
        assert row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    held_out = [
        (label, scored[n].score) for n, label in labels.items() if scored[n].held_out
    ]
    y_true, scores = np.transpose(held_out)
    assert (
        np.mean(scores[y_true == 1] >= 0.5) > 0.85
        and np.mean(scores[y_true == 0] >= 0.5) < 0.01
    )
    assert scores.mean() == pytest.approx(y_true.mean(), abs=0.03)


def test_classifies_unseen_texts_despite_near_duplicates_in_training(spark, model):
    texts = {n: make_text(n, 3 * (n % 2)) for n in range(60)}
    scored = collect_by_id(model.score(documents(spark, texts.items())))
    assert [scored[n].score >= 0.5 for n in texts] == [n % 2 == 1 for n in texts]


def test_training_does_not_deduplicate_texts_that_only_share_a_passage(spark):
    # Each synthetic insult appears in only four texts, and all texts end with the same passage.
    insults = [f"zarf{n}" for n in range(10)]
    passage = make_text("passage", 0, 70)
    rows = [(n, f"{make_text(n, 0, 30)} {passage}") for n in range(600)]
    rows[:40] = [(n, f"{insults[n % 10]} {text}") for n, text in rows[:40]]
    labels = table(spark, [(n, int(n < 40)) for n, _ in rows], LABELS_SCHEMA)
    model = train_toxicity_model(documents(spark, rows), labels)
    scored = collect_by_id(
        model.score(documents(spark, enumerate([*insults, "unseen"]))), "text"
    )
    assert (
        min(scored[word].savings[0] for word in insults)
        > scored["unseen"].savings[0] + 5
    )


def test_calibration_uses_all_labelled_rows(spark):
    rows = [(n, make_text(max(n, 59), 0)) for n in range(100)]
    docs = documents(spark, rows)
    labels = [(n, int(n < 60)) for n in range(100)]
    scored_df = train_toxicity_model(docs, table(spark, labels, LABELS_SCHEMA)).score(
        docs
    )
    assert np.mean([row.score for row in scored_df.collect()]) == pytest.approx(
        0.6, abs=0.05
    )


def test_insults_at_end_of_long_text_increase_score(spark, model):
    clean = make_text(1, 0, 500 * WINDOW_WORDS)
    scored = collect_by_id(
        model.score(documents(spark, [(1, clean), (2, f"{clean} ZARF, quug; vexx!")]))
    )
    assert len(scored[2].savings) == 501 and np.argmax(scored[2].savings) == 500
    assert scored[2].score > 10 * scored[1].score


def test_detects_single_insult_at_any_position_among_unknown_words(spark, model):
    oov_words = [f"unseen{n}" for n in range(WINDOW_WORDS - 1)]
    texts = {
        i: " ".join([*oov_words[:i], "zarf", *oov_words[i:]])
        for i in range(WINDOW_WORDS)
    }
    scored = collect_by_id(
        model.score(documents(spark, [*texts.items(), (-1, " ".join(oov_words))]))
    )
    assert (
        scored[-1].savings[0]
        < model.threshold
        <= min(scored[i].savings[0] for i in texts)
    )


def test_handles_edge_case_rows(spark, model):
    docs = documents(spark, EDGE_CASE_ROWS)
    scores = [row.score for row in model.score(docs).collect()]
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score < 0.5 for score in scores
    )
    filtered_df = model.without_toxic(docs)
    assert filtered_df.columns == docs.columns and filtered_df.where(
        "score = 'extra'"
    ).count() == len(EDGE_CASE_ROWS)
    assert model.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize("labels", [[], [(4, 1)], [(4, 0)]])
def test_scores_are_zero_when_a_class_is_missing(spark, labels):
    docs = documents(spark, EDGE_CASE_ROWS)
    model = train_toxicity_model(docs, table(spark, labels, LABELS_SCHEMA))
    assert {row.score for row in model.score(docs).collect()} == {0}


def test_trains_with_labels_too_large_to_broadcast(spark, as_if_large):
    docs = documents(spark, [(n, make_text(n, 3 * (n % 4 == 0))) for n in range(120)])
    labels = table(spark, [(n, int(n % 4 == 0)) for n in range(100)], LABELS_SCHEMA)
    filtered_df = train_toxicity_model(docs, labels).without_toxic(docs)
    assert sorted(collect_by_id(filtered_df)) == [n for n in range(120) if n % 4]


def test_handles_classes_with_no_words(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    model = train_toxicity_model(docs, table(spark, [(1, 1), (2, 0)], LABELS_SCHEMA))
    assert all(0 <= row.score <= 1 for row in model.score(docs).collect())
