"""Tests for streaming restarts, including a crash between the sink write and the batch commit."""

import random

import numpy as np
import pytest

from tests import samples
from tests.support import assert_same_table, to_pandas, run_sql, collect_sorted
from topicmill.operators.deliveries import delivered_documents
from topicmill.operators.lda.model import TopicModel
from topicmill.plans import inputs
from topicmill.streaming import (
    ingest,
    ingest_sql,
    learning,
    scoring,
    scoring_sql,
    statistics,
    statistics_sql,
)

EXACT_STREAMS = {
    ingest.stream_article_bodies: ingest_sql.STREAM_ARTICLE_BODIES,
    ingest.stream_current_articles: ingest_sql.STREAM_CURRENT_ARTICLES,
    statistics.stream_term_stats: statistics_sql.STREAM_TERM_STATS,
    statistics.stream_daily_intake: statistics_sql.STREAM_DAILY_INTAKE,
    scoring.stream_count_vectors: scoring_sql.STREAM_COUNT_VECTORS,
    scoring.stream_code_labels: scoring_sql.STREAM_CODE_LABELS,
}


def run_with_simulated_crash(spark, job, base_dir):
    """Run a job over two delivery batches, deleting the first commit to force a replay."""
    tables = samples.make_edge_case_tables()
    output = base_dir / "output"
    deliveries = tables["article_deliveries"]
    data_dir = samples.write_collection(
        base_dir, tables | {"article_deliveries": deliveries[:4]}
    )
    job(spark, data_dir, str(output))
    for commit in (output / "stream_checkpoint" / "commits").iterdir():
        commit.unlink()
    samples.append_deliveries(data_dir, deliveries[4:])
    job(spark, data_dir, str(output))
    return job(spark, data_dir, str(output)), data_dir


@pytest.mark.parametrize("job", EXACT_STREAMS)
def test_exactly_once_output_after_crash(spark, tmp_path, job):
    result, data_dir = run_with_simulated_crash(spark, job, tmp_path)
    assert_same_table(result, run_sql(EXACT_STREAMS[job], data_dir))


def test_streaming_scores_match_saved_model(spark, tmp_path):
    result, data_dir = run_with_simulated_crash(
        spark, scoring.stream_topic_scores, tmp_path
    )
    model = TopicModel.load(spark, f"{tmp_path}/output/model")
    expected = model.transform(
        delivered_documents(inputs.read_deliveries(spark, data_dir))
    )
    expected = expected.drop("n_unknown").withColumnRenamed("n_tokens", "n_known")
    assert_same_table(result.drop("topic"), expected)
    rows = to_pandas(result)
    assert np.array_equal(rows.topic, np.stack(rows.shares).argmax(axis=1))


def test_online_training_skips_replayed_batches(spark, tmp_path):
    result, data_dir = run_with_simulated_crash(
        spark, learning.stream_online_topics, tmp_path
    )
    vectors = run_sql(scoring_sql.STREAM_COUNT_VECTORS, data_dir).to_pandas()
    sizes = (len(vectors), vectors.counts.map(sum).sum())
    assert result.select("n_docs", "n_tokens").distinct().collect() == [sizes]
    trainer = learning.StreamingTrainer.resume(spark, f"{tmp_path}/output/models")
    assert trainer.progress == learning.TrainingProgress(2, *sizes)
    assert_same_table(
        trainer.model.describe_topics(), result.drop("n_docs", "n_tokens")
    )


def test_online_topics_favor_frequent_streamed_terms(spark, small_dir):
    rows = to_pandas(learning.stream_online_topics(spark, small_dir))
    term_stats = (
        run_sql(statistics_sql.STREAM_TERM_STATS, small_dir)
        .to_pandas()
        .set_index("term")
    )
    vocab_terms = (
        inputs.build_article_vocabulary(spark, small_dir).local["term"].to_pylist()
    )
    counts = term_stats.tf.reindex(vocab_terms, fill_value=0)
    assert len(rows) == 200 and rows.term.nunique() > 10
    assert (counts[rows.term] > counts.median()).mean() >= 0.6


def test_single_article_after_backlog_updates_model_proportionally(spark, tmp_path):
    rng, day = random.Random(1), samples.MONDAY
    texts = [
        samples.make_topic_text(rng, code) for code in ["SEA", "sea"] * 300 + ["ÄRT"]
    ]
    *backlog, last = [
        (n, "J", str(n), day, day, "========" + t) for n, t in enumerate(texts)
    ]
    tables = samples.make_edge_case_tables() | {"article_deliveries": backlog}
    data_dir = samples.write_collection(tmp_path, tables)
    output = f"{tmp_path}/output"
    learning.stream_online_topics(spark, data_dir, output)
    before = learning.StreamingTrainer.resume(
        spark, f"{output}/models"
    ).model.term_counts.values
    samples.append_deliveries(data_dir, [last])
    learning.stream_online_topics(spark, data_dir, output)
    after = learning.StreamingTrainer.resume(
        spark, f"{output}/models"
    ).model.term_counts.values
    total_variation = np.abs(after / after.sum() - before / before.sum()).sum() / 2
    assert total_variation == pytest.approx(1 / len(texts), rel=0.3)


def test_invalid_deliveries_are_quarantined_once_with_reason(spark, tmp_path):
    run_with_simulated_crash(spark, ingest.stream_article_bodies, tmp_path)
    quarantine_df = spark.read.parquet(f"{tmp_path}/output/quarantine")
    assert collect_sorted(quarantine_df.select("file_name", "reason")) == [
        (".hidden.txt", "hidden_file"),
        ("_hidden.txt", "hidden_file"),
        ("empty.txt", "empty_file"),
        ("mark.txt", "empty_file"),
        ("marks.txt", "too_few_markers"),
        ("n2.txt", "too_few_markers"),
    ]


def test_streamed_articles_have_dominant_topic(spark, small_dir):
    rows = to_pandas(scoring.stream_topic_scores(spark, small_dir))
    assert np.stack(rows.shares).max(axis=1).mean() > 0.15
