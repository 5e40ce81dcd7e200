"""Helpers and classification metrics for the subject codes used as document labels."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, from_json, lit, try_divide, when

from topicmill.operators.bounded import collect_bounded

# Limit for jobs whose model and output hold a value for every code-term or code-document pair.
MAX_CODES = 20_000


def distinct_codes(documents: DataFrame) -> list[str]:
    """Return the distinct non-null codes, sorted by Unicode code point."""
    codes = documents.select("code").dropna().distinct()
    return sorted(row.code for row in collect_bounded(codes, MAX_CODES, "codes"))


def code_array(codes: Iterable[str]) -> Column:
    """Return the codes as a constant array column."""
    return from_json(lit(json.dumps(list(codes))), "ARRAY<STRING>")


def confusion_counts(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Return confusion matrix counts (``code, predicted, n``) for rows with a known true code."""
    labeled = predictions.where(col("code").isNotNull())
    return labeled.groupBy(*group_cols, "code", "predicted").agg(count("*").alias("n"))


def accuracy(confusion: DataFrame) -> DataFrame:
    """Return one row of ``n_coded, n_correct, accuracy``; accuracy is null without labeled rows."""
    totals = confusion.agg(
        coalesce(F.sum("n"), lit(0)).alias("n_coded"),
        coalesce(F.sum(_correct_count()), lit(0)).alias("n_correct"),
    )
    return totals.withColumn("accuracy", try_divide("n_correct", "n_coded"))


def precision_recall(confusion: DataFrame) -> DataFrame:
    """Compute counts, precision, recall and F1 for every true or predicted code."""
    zero = lit(0).cast("bigint")
    true_counts = confusion.select("code", "n", zero, _correct_count())
    predicted_counts = confusion.select("predicted", zero, "n", zero)
    count_cols = ["n_true", "n_predicted", "n_correct"]
    counts = true_counts.toDF("code", *count_cols).union(
        predicted_counts.toDF("code", *count_cols)
    )
    return (
        counts.groupBy("code")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .withColumns(
            {
                "code_precision": try_divide("n_correct", "n_predicted"),
                "code_recall": try_divide("n_correct", "n_true"),
                "f1": 2 * col("n_correct") / (col("n_true") + col("n_predicted")),
            }
        )
    )


def _correct_count() -> Column:
    return when(col("code") == col("predicted"), col("n")).otherwise(0)
