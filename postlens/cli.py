"""Command-line interface with one subcommand per job."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from postlens.errors import PostlensError
from postlens.jobs.drift import report_drift
from postlens.jobs.end_to_end import STAGES, EndToEndRun
from postlens.jobs.explain import publish_dependence, explain_model
from postlens.jobs.normalise import normalise_files, normalise_tables
from postlens.jobs.relabel import LabelledTable
from postlens.jobs.report import report_logged_run
from postlens.jobs.score import score_drafts
from postlens.jobs.train import train_best_model, train_draft_model
from postlens.models.presets import LEARNERS, PREFERRED_LEARNER
from postlens.models.store import DRAFT_MODEL, FULL_MODEL, load_model
from postlens.session import build_session
from postlens.sources.tables import read_exports, read_labelled_posts, read_parquet
from postlens.streaming.drafts import start_draft_scoring, start_traffic_monitor
from postlens.streaming.ingest import start_file_ingest
from postlens.streaming.runner import TriggerConfig
from postlens.streaming.scores import start_metrics_monitor
from postlens.streaming.trending import start_trending_labels

Arguments = argparse.Namespace

# argparse settings keyed by option name. Options without a default are required.
OPTIONS = {
    "exports": {"help": "folder with one subfolder of CSV files per source"},
    "tables": {"help": "folder with the five staged export tables"},
    "posts": {
        "help": "labelled posts, as Parquet or, if the path ends in .csv, as CSV"
    },
    "requests": {"help": "Parquet table of draft requests"},
    "score-log": {"help": "Parquet table of logged scores"},
    "landing": {"help": "folder in which new Parquet files arrive"},
    "model": {"help": "folder of a saved model"},
    "features": {
        "nargs": "+",
        "metavar": "FEATURE[:PARTNER]",
        "help": "what to chart; a missing partner is found",
    },
    "load-name": {"help": "name of this load; a load is merged only once"},
    "threshold": {"type": float, "help": "lowest engagement score that counts as HIGH"},
    "output": {"help": "folder for the job's tables and documents"},
    "model-name": {
        "default": FULL_MODEL,
        "choices": [FULL_MODEL, DRAFT_MODEL],
        "help": "which model of the folder",
    },
    "learner": {
        "default": PREFERRED_LEARNER,
        "choices": list(LEARNERS),
        "help": "the classifier to fit",
    },
    "learners": {
        "default": list(LEARNERS),
        "choices": list(LEARNERS),
        "nargs": "+",
        "help": "classifiers to compare",
    },
    "sample-size": {
        "default": None,
        "type": int,
        "help": "explain a uniform sample of this size, not every post",
    },
    "stage": {
        "default": None,
        "choices": STAGES,
        "help": "run just this stage, even if it has finished before",
    },
    "interval": {
        "default": None,
        "help": "keep running, with a batch at this interval, such as '1 minute'",
    },
    "max-files": {
        "default": TriggerConfig.max_files_per_batch,
        "type": int,
        "help": "most files in one batch",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job specified in ``argv`` and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("postlens").setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except PostlensError as error:
        print(f"postlens: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "postlens", description="Label, model and explain the engagement of posts."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_subcommand(
        name: str, handler: Callable[[SparkSession, Arguments], None], *options: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in (*options, "output"):
            subparser.add_argument(
                f"--{option}",
                required="default" not in OPTIONS[option],
                **OPTIONS[option],
            )

    trigger_options = ("interval", "max-files")
    add_subcommand("normalise-files", _normalise_files, "exports")
    add_subcommand("normalise-tables", _normalise_tables, "tables")
    add_subcommand("merge", _merge, "tables", "load-name")
    add_subcommand("train", _train, "posts", "learners")
    add_subcommand("train-drafts", _train_drafts, "posts", "learner")
    add_subcommand("report", _report, "score-log", "posts")
    add_subcommand("explain", _explain, "posts", "model", "model-name", "sample-size")
    add_subcommand(
        "dependence", _dependence, "posts", "model", "model-name", "features"
    )
    add_subcommand("drift", _drift, "posts", "tables", "requests")
    add_subcommand("score", _score, "requests", "model")
    add_subcommand("run", _run, "exports", "stage", "learner")
    add_subcommand("stream-files", _stream_files, "exports", *trigger_options)
    add_subcommand(
        "stream-trending", _stream_trending, "landing", "threshold", *trigger_options
    )
    add_subcommand(
        "stream-drafts", _stream_drafts, "landing", "model", *trigger_options
    )
    add_subcommand(
        "stream-traffic", _stream_traffic, "landing", "model", *trigger_options
    )
    add_subcommand(
        "stream-metrics", _stream_metrics, "landing", "posts", *trigger_options
    )
    return parser


def _normalise_files(spark: SparkSession, args: Arguments) -> None:
    """Label the posts of raw CSV exports."""
    normalise_files(spark, args.exports, args.output)


def _normalise_tables(spark: SparkSession, args: Arguments) -> None:
    """Label the posts of staged export tables."""
    normalise_tables(read_exports(spark, args.tables), args.output)


def _merge(spark: SparkSession, args: Arguments) -> None:
    """Merge a new load of export tables into a labelled table."""
    LabelledTable(spark, args.output).merge(
        args.load_name, read_exports(spark, args.tables)
    )


def _train(spark: SparkSession, args: Arguments) -> None:
    """Compare classifiers, then refit, test and save the best."""
    learners = {name: LEARNERS[name] for name in args.learners}
    train_best_model(
        read_labelled_posts(spark, args.posts), args.output, learners
    ).show()


def _train_drafts(spark: SparkSession, args: Arguments) -> None:
    """Train and save the model for drafts, which does without view counts."""
    train_draft_model(
        read_labelled_posts(spark, args.posts), args.output, LEARNERS[args.learner]
    ).show()


def _report(spark: SparkSession, args: Arguments) -> None:
    """Publish the run report from logged scores."""
    score_log_df = read_parquet(spark, args.score_log, "score log")
    report_logged_run(
        score_log_df, read_labelled_posts(spark, args.posts), args.output
    ).drop("report_json").show()


def _explain(spark: SparkSession, args: Arguments) -> None:
    """Publish a saved model's feature importances and chart data."""
    explain_model(
        read_labelled_posts(spark, args.posts),
        args.model,
        args.output,
        args.model_name,
        args.sample_size,
    )


def _dependence(spark: SparkSession, args: Arguments) -> None:
    """Publish how chosen features move a saved model's predictions."""
    feature_pairs = {
        name: partner or None
        for name, _, partner in (spec.partition(":") for spec in args.features)
    }
    publish_dependence(
        read_labelled_posts(spark, args.posts),
        args.model,
        feature_pairs,
        args.output,
        args.model_name,
    )


def _drift(spark: SparkSession, args: Arguments) -> None:
    """Report how far exports and drafts lie from the training posts."""
    requests_df = read_parquet(spark, args.requests, "request table")
    report_drift(
        read_labelled_posts(spark, args.posts),
        read_exports(spark, args.tables),
        requests_df,
        args.output,
    )


def _score(spark: SparkSession, args: Arguments) -> None:
    """Answer a batch of draft requests."""
    score_drafts(
        read_parquet(spark, args.requests, "request table"), args.model, args.output
    )


def _run(spark: SparkSession, args: Arguments) -> None:
    """Normalise, train and explain, resuming at the first unfinished stage."""
    pipeline = EndToEndRun(spark, args.exports, args.output, LEARNERS[args.learner])
    if args.stage:
        pipeline.run_stage(args.stage)
    else:
        pipeline.run().show()


def _stream_files(spark: SparkSession, args: Arguments) -> None:
    """Append the posts of export files as they land."""
    start_file_ingest(
        spark, args.exports, args.output, _trigger_settings(args)
    ).awaitTermination()


def _stream_trending(spark: SparkSession, args: Arguments) -> None:
    """Keep each trending video's latest engagement and class."""
    start_trending_labels(
        spark, args.landing, args.threshold, args.output, _trigger_settings(args)
    ).awaitTermination()


def _stream_drafts(spark: SparkSession, args: Arguments) -> None:
    """Answer draft requests as they arrive."""
    model = load_model(spark, args.model, DRAFT_MODEL)
    start_draft_scoring(
        spark, args.landing, model, args.output, _trigger_settings(args)
    ).awaitTermination()


def _stream_traffic(spark: SparkSession, args: Arguments) -> None:
    """Keep hourly counts of draft requests."""
    model = load_model(spark, args.model, DRAFT_MODEL)
    start_traffic_monitor(
        spark, args.landing, model, args.output, _trigger_settings(args)
    ).awaitTermination()


def _stream_metrics(spark: SparkSession, args: Arguments) -> None:
    """Keep test metrics current while scores are being logged."""
    posts_df = read_labelled_posts(spark, args.posts)
    start_metrics_monitor(
        args.landing, posts_df, args.output, _trigger_settings(args)
    ).awaitTermination()


def _trigger_settings(args: Arguments) -> TriggerConfig:
    return TriggerConfig(args.max_files, args.interval)
