"""Tests for language identification: held-out accuracy, calibration, sparsity and edge cases."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    read_column_by_id,
    documents,
    table,
)
from topicmill.llm import queries
from topicmill.llm.language import LanguageSettings, count_grams, train_language_model

LABELLED_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"
ALPHABETS = {"aa": "abcdef ", "bb": "defghi ", "cc": "αβγδεζ "}


def make_labelled_rows(doc_ids, noise_rate=0.0):
    """Yield rows in three synthetic languages, randomly labelled with probability ``noise_rate``."""
    rng = random.Random(doc_ids[0])
    for doc_id in doc_ids:
        language = list(ALPHABETS)[doc_id % 3]
        label = rng.choice(list(ALPHABETS)) if rng.random() < noise_rate else language
        yield doc_id, "".join(rng.choices(ALPHABETS[language], k=80)), label


def test_ngrams_are_counted_per_text():
    texts = ["Abab é", "", None, "b"]
    actual = count_grams(pa.array(texts), 18)
    for text, start, end in zip(texts, actual.bounds, actual.bounds[1:]):
        padded = "" if text is None else f" {text.lower()} "
        expected = Counter(
            padded[pos:][:n] for n in (1, 2, 3) for pos in range(len(padded) - n + 1)
        )
        assert sorted(actual.counts[start:end]) == sorted(expected.values())


def test_predicted_languages_are_accurate_on_held_out_documents(spark, small_dir):
    labels = read_column_by_id(small_dir, column="lang")
    predictions = collect_by_id(queries.predicted_languages(spark, small_dir))
    assert predictions.keys() == labels.keys()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, row in predictions.items()
    )
    assert all(0 <= row.score <= 1 for row in predictions.values())
    assert (
        np.mean(
            [
                row.lang_pred == labels[doc_id]
                for doc_id, row in predictions.items()
                if row.held_out
            ]
        )
        > 0.97
    )


def test_temperature_scaling_calibrates_scores(spark):
    noisy_df = table(spark, make_labelled_rows(range(1500), 0.3), LABELLED_SCHEMA)
    model = train_language_model(noisy_df, LanguageSettings(calibration_share=0.4))
    predictions = model.predict(
        table(spark, make_labelled_rows(range(2000, 3500), 0.3), LABELLED_SCHEMA)
    ).collect()
    accuracy = np.mean([row.lang_pred == row.lang for row in predictions])
    assert model.temperature > 1.2 and accuracy > 0.65
    assert np.mean([row.score for row in predictions]) == pytest.approx(
        accuracy, abs=0.06
    )


def test_l1_weights_are_sparse_and_independent_of_partitioning(spark):
    train_df = table(spark, make_labelled_rows(range(300)), LABELLED_SCHEMA)
    dense_model, sparse_model, repartitioned_model = (
        train_language_model(
            df, LanguageSettings(max_docs_per_language=40, l1=l1, epochs=2)
        )
        for df, l1 in ((train_df, 0.0), (train_df, 0.3), (train_df.repartition(7), 0.3))
    )
    assert (
        0
        < np.count_nonzero(sparse_model.weights)
        < np.count_nonzero(dense_model.weights) / 4
    )
    assert np.array_equal(sparse_model.weights, repartitioned_model.weights)
    assert all(
        row.lang_pred == row.lang for row in sparse_model.predict(train_df).collect()
    )


def test_handles_edge_case_rows(spark):
    edge_cases = [
        (None, "abc", "aa"),
        (1, None, "zz"),
        (2, "123", "zz"),
        (3, "abc", None),
        (4, "ω", "w"),
    ]
    model = train_language_model(
        table(
            spark,
            [*make_labelled_rows(range(30)), *edge_cases, *edge_cases],
            LABELLED_SCHEMA,
        )
    )
    assert model.languages == ["aa", "bb", "cc", "w"]
    predictions = model.predict(
        documents(spark, [*EDGE_CASE_ROWS, (10, "12 !")])
    ).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS) + 1
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in model.languages and 0.25 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    assert model.predict(documents(spark, [])).collect() == []


def test_predicts_undetermined_without_training_labels(spark):
    model = train_language_model(table(spark, [], LABELLED_SCHEMA))
    assert model.predict(documents(spark, [(1, "abc")])).first().lang_pred == "und"
