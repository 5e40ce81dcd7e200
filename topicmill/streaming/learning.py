"""Online topic model training on the article stream."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from topicmill.errors import EmptyCorpus
from topicmill.operators.deliveries import delivered_documents
from topicmill.operators.lda.model import TopicModel
from topicmill.operators.lda.online import update_posterior, init_random_posterior
from topicmill.operators.vectors import count_active_terms
from topicmill.operators.vocabulary import Vocabulary
from topicmill.plans.inputs import build_article_vocabulary
from topicmill.settings import WELL_SEPARATED_LDA
from topicmill.sources import filesystem
from topicmill.sources.scratch import cached, resolve_output_folder
from topicmill.streaming.batches import (
    read_delivery_stream,
    drain_batch,
    process_available,
)

_VERSION_LABEL = "batches"


@dataclass(frozen=True)
class TrainingProgress:
    """Cumulative counts of the batches, documents and tokens a model has been trained on."""

    n_batches: int = 0
    n_docs: int = 0
    n_tokens: int = 0


class StreamingTrainer:
    """Updates a model on each batch and checkpoints it with the number of batches processed."""

    def __init__(
        self, folder: str, model: TopicModel, progress: TrainingProgress
    ) -> None:
        self._folder = folder
        self.model = model
        self.progress = progress

    @classmethod
    def start(cls, folder: str, vocabulary: Vocabulary) -> StreamingTrainer:
        """Initialize a fixed-vocabulary model from the prior, jittered to break topic symmetry."""
        if vocabulary.size == 0:
            raise EmptyCorpus("the vocabulary is empty, so no topics can be learned")
        noise = init_random_posterior(vocabulary, WELL_SEPARATED_LDA)
        prior = WELL_SEPARATED_LDA.term_prior
        topics = noise.apply(lambda sample: prior + prior * prior * (sample - 1))
        trainer = cls(
            folder,
            TopicModel(vocabulary, topics, WELL_SEPARATED_LDA),
            TrainingProgress(),
        )
        trainer._save()
        return trainer

    @classmethod
    def resume(cls, spark: SparkSession, folder: str) -> StreamingTrainer | None:
        """Resume from the latest saved model in ``folder``, or return None if there is none."""
        version = filesystem.find_latest_complete_number(spark, folder, _VERSION_LABEL)
        if version is None:
            return None
        path = filesystem.numbered_folder_path(folder, _VERSION_LABEL, version)
        manifest = filesystem.read_manifest(spark, path)
        progress = TrainingProgress(
            **{name: manifest[name] for name in asdict(TrainingProgress())}
        )
        return cls(folder, TopicModel.load(spark, f"{path}/model"), progress)

    def learn(self, batch_df: DataFrame, batch_id: int) -> None:
        """Train on a batch of deliveries, skipping batches already applied to the saved model."""
        prev_progress = self.progress
        if batch_id < prev_progress.n_batches:
            drain_batch(batch_df)
            return
        settings = self.model.settings
        topics = self.model.term_counts
        with cached(self.model.vectorize(delivered_documents(batch_df))) as vectors_df:
            totals_df = vectors_df.agg(
                count("*"), F.sum("n_tokens"), F.sum(count_active_terms())
            )
            n_docs, n_tokens, n_entries = (total or 0 for total in totals_df.first())
            if n_tokens:
                topics = update_posterior(topics, vectors_df, settings, n_entries)
        self.model = replace(self.model, term_counts=topics)
        self.progress = TrainingProgress(
            n_batches=batch_id + 1,
            n_docs=prev_progress.n_docs + n_docs,
            n_tokens=prev_progress.n_tokens + n_tokens,
        )
        self._save()

    def _save(self) -> None:
        path = filesystem.numbered_folder_path(
            self._folder, _VERSION_LABEL, self.progress.n_batches
        )
        self.model.save(f"{path}/model")
        filesystem.write_manifest(
            self.model.term_counts.spark, path, asdict(self.progress)
        )


def stream_online_topics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a 20-topic model on the delivery stream using the article vocabulary.

    Articles are weighted equally regardless of batch size. The model is saved under
    ``models`` after every batch.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_online_topics")
    models_dir = f"{folder}/models"
    trainer = StreamingTrainer.resume(spark, models_dir)
    if trainer is None:
        trainer = StreamingTrainer.start(
            models_dir, build_article_vocabulary(spark, data_dir)
        )
    process_available(read_delivery_stream(spark, data_dir), folder, trainer.learn)
    totals = {"n_docs": trainer.progress.n_docs, "n_tokens": trainer.progress.n_tokens}
    return trainer.model.describe_topics().withColumns(
        {name: lit(total).cast("bigint") for name, total in totals.items()}
    )
