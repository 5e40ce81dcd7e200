"""Test entity dictionary extraction, tagging and entity features. All sentences are synthetic."""

import pandas as pd
import pytest
import regex

from tests import samples
from tests.support import to_pandas, run_sql, collect_sorted
from topicmill.operators import bounded
from topicmill.operators.entities import (
    EntityModel,
    extract_entity_names,
    save_entity_model,
)
from topicmill.plans import classification, classification_sql, entities, ingest_sql


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id INT, text STRING")


def test_extracted_entities_match_manual_annotations(spark, tmp_path):
    annotations = {
        "The disease may increase or decrease the release of IL-6, as the database shows.": [
            ("IL-6", "symbol")
        ],
        "RESULTS: The results of the diagnosis are in Table2, and more results in Figure 3.": [],
        "Women with breast cancer (BC) were seen in Boston and in New York.": [
            ("breast cancer", "term"),
            ("BC", "acronym"),
            ("Boston", "name"),
            ("New York", "name"),
        ],
        "Damage to DNA activates p53 in breast cancer, but not in the rest (NS).": [
            ("DNA", "acronym"),
            ("p53", "symbol"),
            ("breast cancer", "term"),
        ],
        "We call this the Study. It is a study like any other study.": [],
        None: [],
    }
    docs = documents(spark, annotations)
    save_entity_model(extract_entity_names(docs), str(tmp_path))
    mentions = sorted(
        EntityModel.load(spark, str(tmp_path)).tag(docs, ["doc_id"]).collect()
    )
    for doc_id, expected in enumerate(annotations.values()):
        assert [(m.entity, m.label) for m in mentions if m.doc_id == doc_id] == expected


def test_classifier_extracts_entities_from_training_records_only(spark, tmp_path):
    lines = [
        "code text",
        'A "wave IL-6"',
        'A "wave"',
        'B "tide"',
        'B "CD-8"',
        '"" "TP-53"',
    ]
    rows = [("export.csv", line_no, line) for line_no, line in enumerate(lines, 1)]
    data_dir = samples.write_collection(tmp_path, {"coded_lines": rows})
    entities.classify_with_entities(spark, data_dir, f"{tmp_path}/output")
    model = EntityModel.load(spark, f"{tmp_path}/output/entity_model")
    assert collect_sorted(model.names) == [("IL-6", "symbol")]


@pytest.mark.parametrize("max_broadcast", [10**6, 0])
def test_curated_dictionary_prefers_longest_match(
    spark, tmp_path, monkeypatch, max_broadcast
):
    monkeypatch.setattr(bounded, "MAX_BROADCAST_BYTES", max_broadcast)
    names = [("tumor  necrosis factor", "protein"), ("necrosis", "condition")]
    names += [("?", "wordless"), ("a", None)]
    save_entity_model(spark.createDataFrame(names, ["entity", "label"]), str(tmp_path))
    texts = ["a tumor necrosis\nfactor, then necrosis", "Necrosis", "", None]
    mentions = EntityModel.load(spark, str(tmp_path)).tag(
        documents(spark, texts), ["doc_id"]
    )
    expected = [
        (0, 2, "tumor necrosis factor", "protein"),
        (0, 6, "necrosis", "condition"),
    ]
    assert collect_sorted(mentions) == expected


def test_mentions_match_reference_lookup(spark, small_dir, tmp_path):
    entities_df = entities.tag_named_entities(spark, small_dir)
    save_entity_model(entities_df.where("NOT contains(entity, ' ')"), str(tmp_path))
    mentions = entities.tag_named_entities(spark, small_dir, model_dir=str(tmp_path))
    labels = dict(pd.read_parquet(tmp_path / "names").values)
    expected = {
        (record["file_name"], record["line_no"], position, word, labels[word])
        for record in run_sql(ingest_sql.CODED_RECORDS, small_dir).to_pylist()
        for position, word in enumerate(
            regex.findall(r"[\p{L}\d]+(?:-[\p{L}\d]+)*", record["text"] or ""), 1
        )
        if word in labels
    }
    assert len(expected) > 800 and collect_sorted(mentions) == sorted(
        expected, key=repr
    )


def test_entity_features_distinguish_names_that_collide_after_cleaning(spark, tmp_path):
    lines = ["code text", *['A "about IL-6"', 'B "about CD-6"', 'C "plain words"'] * 10]
    rows = [("export.csv", line_no, line) for line_no, line in enumerate(lines, 1)]
    data_dir = samples.write_collection(tmp_path, {"coded_lines": rows})
    misclassified = "code != predicted"
    assert (
        not classification.classify_coded_files(spark, data_dir)
        .where(misclassified)
        .isEmpty()
    )
    assert (
        entities.classify_with_entities(spark, data_dir).where(misclassified).isEmpty()
    )


def test_entity_features_do_not_degrade_accuracy(spark, small_dir):
    result = to_pandas(entities.classify_with_entities(spark, small_dir)).dropna()
    baseline = (
        run_sql(classification_sql.CLASSIFY_CODED_FILES, small_dir).to_pandas().dropna()
    )
    assert len(result) == len(baseline)
    assert (result.code == result.predicted).mean() >= (
        baseline.code == baseline.predicted
    ).mean() - 0.05
