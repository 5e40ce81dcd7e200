"""LDA training loop, with checkpoints for resuming interrupted runs."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession

from topicmill.errors import CheckpointMismatch
from topicmill.operators.corpus import Corpus
from topicmill.operators.lda.em import EmTrainer
from topicmill.operators.lda.matrix import ROW_SCHEMA, sum_rows
from topicmill.operators.lda.model import TopicModel
from topicmill.operators.lda.online import OnlineTrainer
from topicmill.settings import EM, DISABLED, LdaSettings
from topicmill.sources import filesystem
from topicmill.sources.sinks import write_table

Trainer = EmTrainer | OnlineTrainer

_ITERATION = "iteration"


@dataclass(frozen=True)
class TopicFit:
    """A fitted topic model and its training state.

    Attributes:
        resumed_from: the number of completed iterations restored from a checkpoint.
    """

    model: TopicModel
    corpus: Corpus
    trainer: Trainer
    resumed_from: int

    @property
    def iterations(self) -> int:
        """The number of completed iterations."""
        return self.trainer.iteration

    @cached_property
    def avg_log_likelihood(self) -> float | None:
        """The mean training log-likelihood per document, or ``None`` for online training.

        Only EM fits a topic distribution for every document.
        """
        if isinstance(self.trainer, EmTrainer):
            return self.trainer.log_likelihood() / self.corpus.n_docs
        return None


def fit_topics(
    corpus: Corpus,
    settings: LdaSettings,
    checkpoint_dir: str | None = None,
    stop_after: int | None = None,
) -> TopicFit:
    """Fit a topic model using the algorithm specified in ``settings``.

    Args:
        checkpoint_dir: where to save the state at every checkpoint interval. If it contains a
            complete checkpoint of the same fit, training resumes from there.
        stop_after: an iteration at which to stop early, to split a long fit across several runs.
    """
    corpus.require_terms()
    if settings.algorithm == EM:
        trainer: Trainer = EmTrainer.from_random_start(corpus, settings)
    else:
        trainer = OnlineTrainer(corpus, settings)
    last_iteration = settings.max_iterations
    interval = settings.checkpoint_interval
    resumed_from = 0
    if stop_after is not None:
        last_iteration = min(last_iteration, stop_after)
    if checkpoint_dir and interval != DISABLED:
        corpus_stats = [
            corpus.n_docs,
            corpus.vocabulary.size,
            corpus.n_nonzero,
            corpus.n_tokens,
        ]
        run_signature = asdict(settings) | {"corpus": corpus_stats}
        claim_output_folder(corpus.vectors.sparkSession, checkpoint_dir, run_signature)
        _restore_latest_checkpoint(trainer, checkpoint_dir)
        resumed_from = trainer.iteration
        for iteration in range(resumed_from + interval, last_iteration + 1, interval):
            _save(trainer.run_to(iteration), checkpoint_dir)
    trainer.run_to(last_iteration)
    model = TopicModel(
        corpus.vocabulary, trainer.term_counts, settings, corpus.extra_stopwords
    )
    return TopicFit(model, corpus, trainer, resumed_from)


def claim_output_folder(
    spark: SparkSession, folder: str, run_signature: dict[str, Any]
) -> None:
    """Write ``run_signature`` as the folder's manifest, or raise if an existing manifest differs."""
    expected = json.loads(json.dumps(run_signature))
    existing = filesystem.read_manifest(spark, folder)
    if existing is None:
        filesystem.write_manifest(spark, folder, expected)
    elif existing != expected:
        mismatched_keys = sorted(
            key for key in expected | existing if expected.get(key) != existing.get(key)
        )
        raise CheckpointMismatch(
            f"{folder} belongs to a run with other {', '.join(mismatched_keys)}"
        )


def _save(trainer: Trainer, checkpoint_dir: str) -> None:
    folder = filesystem.numbered_folder_path(
        checkpoint_dir, _ITERATION, trainer.iteration
    )
    write_table(trainer.term_counts.table, folder, "term_counts")
    if isinstance(trainer, EmTrainer):
        trainer.store_documents(folder)
    filesystem.write_manifest(
        trainer.term_counts.spark, folder, {"iteration": trainer.iteration}
    )


def _restore_latest_checkpoint(trainer: Trainer, checkpoint_dir: str) -> None:
    initial_counts = trainer.term_counts
    iteration = filesystem.find_latest_complete_number(
        initial_counts.spark, checkpoint_dir, _ITERATION
    )
    if iteration is None:
        return
    folder = filesystem.numbered_folder_path(checkpoint_dir, _ITERATION, iteration)
    counts_df = initial_counts.spark.read.schema(ROW_SCHEMA).parquet(
        f"{folder}/term_counts"
    )
    trainer.iteration = iteration
    trainer.term_counts = sum_rows(
        counts_df, initial_counts.n_terms, initial_counts.width, max_rows_per_term=1
    )
    if isinstance(trainer, EmTrainer):
        trainer.restore_documents(folder)
