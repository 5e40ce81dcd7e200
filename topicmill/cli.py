"""Command-line interface for the jobs that read plain files."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence
from itertools import groupby
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from topicmill.errors import TopicmillError
from topicmill.operators.entities import EntityModel, save_entity_model
from topicmill.operators.lda.model import TOP_TERMS
from topicmill.operators.stopwords import SCHOLARLY_STOPWORDS
from topicmill.plans import inputs
from topicmill.plans.classification import classify_files
from topicmill.plans.ingest import LINE_TABLES, import_files
from topicmill.plans.mixtures import score_files
from topicmill.plans.topics import TopicReport, model_files
from topicmill.session import build_session
from topicmill.settings import (
    COMPACT_VOCABULARY,
    DEFAULT_EM,
    TOPIC_VOCABULARY,
    LdaSettings,
    VocabularyLimits,
)

_LDA_OPTIONS = {
    "algorithm": (str, "em or online"),
    "k": (int, "number of topics"),
    "max_iterations": (int, "number of iterations"),
    "doc_concentration": (float, "prior on a document's topics; -1 is automatic"),
    "topic_concentration": (float, "prior on a topic's terms; -1 is automatic"),
    "checkpoint_interval": (int, "iterations between checkpoints; -1 is never"),
    "seed": (int, "fixes the random start and the mini-batches"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("topicmill").setLevel(logging.INFO)
    try:
        print(options.run(build_session(), options))
    except (TopicmillError, AnalysisException) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def format_report(report: TopicReport) -> str:
    """Format the summary and each topic's top terms for terminal output."""
    lines = [
        f"{name}: {value}"
        for name, value in report.summary.items()
        if value is not None
    ]
    for topic, rows in groupby(
        sorted(report.topics.collect()), key=lambda row: row.topic
    ):
        lines += [
            "",
            f"topic {topic}",
            *(f"  {row.weight:.6f}  {row.term}" for row in rows),
        ]
    return "\n".join(lines)


def _run_topics(spark: SparkSession, options: argparse.Namespace) -> str:
    report = model_files(
        spark,
        options.paths,
        options.output,
        route=options.route,
        lda=LdaSettings(**{name: getattr(options, name) for name in _LDA_OPTIONS}),
        checkpoint_dir=options.checkpoint_dir,
        top_n=options.top_n,
        file_format=options.format,
        **_vocabulary_arguments(options),
    )
    return format_report(report)


def _run_classify(spark: SparkSession, options: argparse.Namespace) -> str:
    report = classify_files(
        spark,
        options.paths,
        options.output,
        entity_model_dir=options.entity_model,
        **_vocabulary_arguments(options),
    )
    return "\n".join(
        f"{name}: {value}" for name, value in report.accuracy.first().asDict().items()
    )


def _run_score(spark: SparkSession, options: argparse.Namespace) -> str:
    scores = score_files(
        spark, options.paths, options.model, options.output, options.route
    )
    return f"n_docs: {scores.count()}"


def _run_import(spark: SparkSession, options: argparse.Namespace) -> str:
    return f"n_lines: {import_files(spark, options.paths, options.output, options.table).count()}"


def _run_names(spark: SparkSession, options: argparse.Namespace) -> str:
    save_entity_model(spark.read.csv(options.paths, header=True), options.output)
    return f"n_names: {EntityModel.load(spark, options.output).names.count()}"


def _vocabulary_arguments(options: argparse.Namespace) -> dict[str, Any]:
    return {
        "limits": VocabularyLimits(options.vocab_size, options.min_df, options.max_df),
        "stopword_paths": options.stopword_file,
        "extra_stopwords": SCHOLARLY_STOPWORDS if options.scholarly_stopwords else (),
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "topicmill", description="Topics and classes of text files."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, help_text: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=help_text, formatter_class=argparse.ArgumentDefaultsHelpFormatter
        )
        subparser.add_argument("paths", nargs="+", help="input files, folders or globs")
        subparser.add_argument(
            "--output", required=True, help="folder for the result tables"
        )
        return subparser

    topics_cmd = add_command("topics", "find the topics of a collection")
    topics_cmd.set_defaults(run=_run_topics)
    _add_route_option(topics_cmd)
    _add_vocabulary_options(topics_cmd, TOPIC_VOCABULARY)
    for name, (arg_type, help_text) in _LDA_OPTIONS.items():
        flag = f"--{name.replace('_', '-')}"
        topics_cmd.add_argument(
            flag, type=arg_type, default=getattr(DEFAULT_EM, name), help=help_text
        )
    topics_cmd.add_argument(
        "--checkpoint-dir", help="folder from which a stopped run goes on"
    )
    topics_cmd.add_argument(
        "--top-n", type=int, default=TOP_TERMS, help="terms to list per topic"
    )
    formats = ["parquet", "orc", "json", "csv"]
    topics_cmd.add_argument(
        "--format", choices=formats, default="parquet", help="of the report"
    )

    classify_cmd = add_command(
        "classify", "learn and predict the codes of delimited files"
    )
    classify_cmd.set_defaults(run=_run_classify)
    _add_vocabulary_options(classify_cmd, COMPACT_VOCABULARY)
    classify_cmd.add_argument(
        "--entity-model", help="a saved entity model, for further features"
    )

    score_cmd = add_command("score", "give topics to new documents under a saved model")
    score_cmd.set_defaults(run=_run_score)
    _add_route_option(score_cmd)
    score_cmd.add_argument(
        "--model", required=True, help="the folder 'model' of a topics run"
    )

    names_cmd = add_command(
        "names", "make an entity model from CSV files with the columns entity, label"
    )
    names_cmd.set_defaults(run=_run_names)

    import_cmd = add_command(
        "import", "store files as one of a collection's line tables"
    )
    import_cmd.set_defaults(run=_run_import)
    import_cmd.add_argument(
        "--table", choices=LINE_TABLES, default=LINE_TABLES[0], help="to make"
    )
    return parser


def _add_route_option(parser: argparse.ArgumentParser) -> None:
    routes = [inputs.ARTICLES, inputs.CODED, inputs.LINES]
    help_text = "one document per article body, per delimited record, or per line"
    parser.add_argument(
        "--route", choices=routes, default=inputs.ARTICLES, help=help_text
    )


def _add_vocabulary_options(
    parser: argparse.ArgumentParser, limits: VocabularyLimits
) -> None:
    add = parser.add_argument
    add(
        "--vocab-size",
        type=int,
        default=limits.size,
        help="most terms to keep; -1 is all",
    )
    add(
        "--min-df",
        type=int,
        default=limits.min_df,
        help="fewest documents that hold a term",
    )
    add(
        "--max-df",
        type=float,
        default=limits.max_df,
        help="most of them; a fraction if below 1",
    )
    add(
        "--stopword-file",
        action="append",
        help="a file of extra stop words; may be repeated",
    )
    add(
        "--scholarly-stopwords",
        action="store_true",
        help="also drop citation filler and digits",
    )
