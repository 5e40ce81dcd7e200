"""Jobs that execute the topic model runs requested in the ``run_settings`` table.

Runs on the same route share one tokenization pass and one term statistics table. Run-specific stop
words are applied as a filter on that table, since they do not affect other terms' counts.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast

from topicmill.errors import EmptyCorpus, InvalidSettings
from topicmill.functions.text import is_in_list, remove_stopwords
from topicmill.operators.bounded import collect_bounded, create_local_df
from topicmill.operators.corpus import Corpus
from topicmill.operators.lda.training import fit_topics
from topicmill.operators.stopwords import stopwords_by_file
from topicmill.operators.terms import count_terms, with_terms
from topicmill.operators.vectors import count_vectors
from topicmill.operators.vocabulary import Vocabulary, build_vocabulary
from topicmill.plans import inputs
from topicmill.plans.topics import SUMMARY_SCHEMA, TOPICS_SCHEMA, write_topic_report
from topicmill.session import run_concurrently
from topicmill.settings import LdaSettings, VocabularyLimits
from topicmill.sources import filesystem
from topicmill.sources.scratch import cached, resolve_output_folder
from topicmill.sources.sinks import write_table
from topicmill.sources.tables import read_table

MAX_RUNS = 10_000
ROUTES = (inputs.ARTICLES, inputs.CODED)

_LDA_COLUMNS = (
    "algorithm",
    "k",
    "max_iterations",
    "doc_concentration",
    "topic_concentration",
    "checkpoint_interval",
)
_LIMIT_COLUMNS = {"vocab_size": "size", "min_df": "min_df", "max_df": "max_df"}
_CHECK_SCHEMA = (
    "run_id BIGINT, status STRING, n_docs BIGINT, n_terms BIGINT, n_nonzero BIGINT"
)


@dataclass(frozen=True)
class RunConfig:
    """A validated run request with defaults applied."""

    run_id: int
    route: str
    lda: LdaSettings
    limits: VocabularyLimits
    stopwords: tuple[str, ...]

    @classmethod
    def from_row(cls, row: Row, stop_lists: Mapping[str, frozenset[str]]) -> RunConfig:
        """Parse and validate a ``run_settings`` row, using defaults for null values."""
        overrides = {
            name: value for name, value in row.asDict().items() if value is not None
        }
        route = overrides.get("route", inputs.ARTICLES)
        stopword_file = overrides.get("stopword_file")
        if route not in ROUTES:
            raise InvalidSettings(f"route must be one of {ROUTES}, not {route!r}")
        if stopword_file is not None and stopword_file not in stop_lists:
            raise InvalidSettings(f"there is no stop-word file {stopword_file!r}")
        lda = {name: overrides[name] for name in _LDA_COLUMNS if name in overrides}
        limits = {
            field: overrides[name]
            for name, field in _LIMIT_COLUMNS.items()
            if name in overrides
        }
        stopwords = tuple(sorted(stop_lists.get(stopword_file, ())))
        return cls(
            row.run_id, route, LdaSettings(**lda), VocabularyLimits(**limits), stopwords
        )

    def vocabulary(self, stats: DataFrame, n_docs: int) -> Vocabulary:
        """Build this run's vocabulary from its route's term statistics."""
        filtered_stats = stats.where(~is_in_list("term", self.stopwords))
        return build_vocabulary(filtered_stats, n_docs, self.limits)

    def folder(self, output_dir: str) -> str:
        """Return the output folder for this run's report and checkpoints."""
        return f"{output_dir}/runs/run_id={self.run_id}"

    def fingerprint(self) -> str:
        """Return a fingerprint that changes whenever any setting changes."""
        return filesystem.fingerprint(asdict(self))


def read_run_requests(
    spark: SparkSession, data_dir: str
) -> tuple[list[RunConfig], dict[int, str]]:
    """Return the valid runs and a mapping of invalid run IDs to rejection reasons."""
    stop_lists = stopwords_by_file(read_table(spark, data_dir, "stopword_lines"))
    runs, rejections = [], {}
    for row in collect_bounded(
        read_table(spark, data_dir, "run_settings"), MAX_RUNS, "runs"
    ):
        try:
            runs.append(RunConfig.from_row(row, stop_lists))
        except InvalidSettings as error:
            rejections[row.run_id] = str(error)
    return runs, rejections


def _group_by_route(runs: list[RunConfig]) -> list[list[RunConfig]]:
    groups = ([run for run in runs if run.route == route] for route in ROUTES)
    return [group for group in groups if group]


def requested_run_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's status (``invalid``, ``empty`` or ``ok``) and size without fitting it."""
    runs, rejections = read_run_requests(spark, data_dir)

    def check_route(route_runs: list[RunConfig]) -> list[dict[str, Any]]:
        documents = inputs.read_table_documents(spark, data_dir, route_runs[0].route)
        stats, n_docs = count_terms(with_terms(documents.rows))
        vocabularies = run_concurrently(
            spark, lambda run: run.vocabulary(stats, n_docs), route_runs
        )
        return [
            {
                "run_id": run.run_id,
                "status": "ok" if vocabulary.size else "empty",
                "n_docs": n_docs,
                "n_terms": vocabulary.size,
                "n_nonzero": vocabulary.total("df"),
            }
            for run, vocabulary in zip(route_runs, vocabularies)
        ]

    rows = [{"run_id": run_id, "status": "invalid"} for run_id in rejections]
    for route_results in run_concurrently(spark, check_route, _group_by_route(runs)):
        rows += route_results
    return create_local_df(spark, rows, _CHECK_SCHEMA)


def requested_run_topics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit all valid, non-empty runs and return their topics.

    Each run writes its report under ``runs/run_id=N``. Rejected runs are written to the ``refused``
    table with a reason. Rerunning on the same folder skips completed runs with unchanged settings.
    """
    folder = resolve_output_folder(spark, output_dir, "requested_runs")
    runs, rejections = read_run_requests(spark, data_dir)
    pending = [
        run
        for run in runs
        if filesystem.read_manifest(spark, run.folder(folder))
        != {"settings": run.fingerprint()}
    ]
    for empty_runs in run_concurrently(
        spark,
        lambda group: _fit_route_runs(spark, data_dir, group, folder),
        _group_by_route(pending),
    ):
        rejections |= empty_runs
    rejection_rows = [
        {"run_id": run_id, "reason": reason} for run_id, reason in rejections.items()
    ]
    write_table(
        create_local_df(spark, rejection_rows, "run_id BIGINT, reason STRING"),
        folder,
        "refused",
    )

    def read_run_outputs(table: str, schema: str) -> DataFrame:
        paths = [
            f"{run.folder(folder)}/{table}"
            for run in runs
            if run.run_id not in rejections
        ]
        reader = spark.read.schema(f"{schema}, run_id BIGINT")
        return (
            reader.option("basePath", f"{folder}/runs") if paths else reader
        ).parquet(*paths)

    summaries = read_run_outputs("summary", SUMMARY_SCHEMA).withColumnRenamed(
        "vocab_size", "n_terms"
    )
    run_metrics = summaries.select(
        "run_id", "algorithm", "n_docs", "n_terms", "avg_log_likelihood"
    )
    # Safe to broadcast: there is one summary row per run, so at most MAX_RUNS rows.
    return read_run_outputs("topics", TOPICS_SCHEMA).join(
        broadcast(run_metrics), "run_id"
    )


def _fit_route_runs(
    spark: SparkSession, data_dir: str, runs: list[RunConfig], folder: str
) -> dict[int, str]:
    """Fit the runs for one route and return any empty-corpus error messages, keyed by run ID."""
    documents = inputs.read_table_documents(spark, data_dir, runs[0].route)
    with cached(
        with_terms(documents.rows.select(*documents.keys, "text"))
    ) as tokenized:
        stats, n_docs = count_terms(tokenized)

        def fit_run(run: RunConfig) -> str | None:
            vocabulary = run.vocabulary(stats, n_docs)
            filtered_docs = tokenized.withColumn(
                "terms", remove_stopwords("terms", run.stopwords)
            )
            vectors = count_vectors(filtered_docs, vocabulary)
            corpus = Corpus(
                vectors, documents.keys, vocabulary, n_docs, frozenset(run.stopwords)
            )
            try:
                corpus.require_terms()
            except EmptyCorpus as error:
                return str(error)
            run_dir = run.folder(folder)
            filesystem.mark_incomplete(spark, run_dir)
            fit = fit_topics(
                corpus.store(), run.lda, f"{run_dir}/checkpoints/{run.fingerprint()}"
            )
            write_topic_report(fit, run_dir)
            filesystem.write_manifest(spark, run_dir, {"settings": run.fingerprint()})
            return None

        error_messages = run_concurrently(spark, fit_run, runs)
    return {
        run.run_id: message for run, message in zip(runs, error_messages) if message
    }
