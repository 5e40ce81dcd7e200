"""Tag named entities in the coded texts and use them as classification features.

Both jobs load the model in ``model_dir``, which ``save_entity_model`` builds from a list of names.
If it is omitted, they first extract entity names from the texts and save them as ``entity_model``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicmill.operators.coded import LINE_KEYS
from topicmill.operators.entities import (
    EntityModel,
    extract_entity_names,
    save_entity_model,
)
from topicmill.plans import inputs
from topicmill.plans.classification import classify_records, is_training
from topicmill.settings import COMPACT_VOCABULARY
from topicmill.sources.scratch import resolve_output_folder
from topicmill.sources.sinks import write_table


def _load_or_train_entity_model(
    records: DataFrame, output_path: str, model_dir: str | None
) -> EntityModel:
    if model_dir is None:
        model_dir = f"{output_path}/entity_model"
        save_entity_model(extract_entity_names(records), model_dir)
    return EntityModel.load(records.sparkSession, model_dir)


def tag_named_entities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Write all mentions of known entities in the coded texts to the ``mentions`` table."""
    records = inputs.read_coded_texts(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir, "entities")
    mentions = _load_or_train_entity_model(records, output_path, model_dir).tag(
        records, LINE_KEYS
    )
    return write_table(mentions, output_path, "mentions")


def classify_with_entities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Classify records as in ``classify_coded_files``, with named entities as additional features.

    Entity names are learned from the training records only.
    """
    records = inputs.read_coded_texts(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir, "entities")
    model = _load_or_train_entity_model(
        records.where(is_training("line_no")), output_path, model_dir
    )
    stopwords = inputs.extra_stopwords(spark, data_dir)
    return classify_records(
        records, output_path, COMPACT_VOCABULARY, stopwords, model
    ).predictions
