"""Queries that backfill a streaming job from a table in several batches and return the job's output table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from postlens.models.store import DRAFT_MODEL, load_model
from postlens.operators.adapters import union_exports
from postlens.operators.labelling import fit_thresholds, build_score_histogram
from postlens.plans.features import read_post_archive
from postlens.schema import POST_COLUMN_TYPES, SCORE_COLUMN
from postlens.sources.archive import unpack_archive, with_archived_names
from postlens.sources.tables import read_exports, read_table
from postlens.storage import new_scratch_path
from postlens.streaming import drafts, ingest, scores, trending
from postlens.streaming.backfill import make_landing_writer, backfill


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest posts from all valid export files as they arrive in the landing folders."""
    landing_path, output_path = _new_stream_paths(spark)
    files = read_table(spark, data_dir, "export_files")
    identify_files = partial(with_archived_names, archive=files)
    start_stream = partial(
        ingest.start_file_ingest,
        spark,
        landing_path,
        output_path,
        identify=identify_files,
    )
    backfill(
        files, "exported_at", partial(unpack_archive, root=landing_path), start_stream
    )
    return ingest.read_ingested_posts(spark, output_path).select(
        "file_id", "source_name", *POST_COLUMN_TYPES, SCORE_COLUMN
    )


def stream_label_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each trending video's latest engagement score against the median of all videos."""
    landing_path, output_path = _new_stream_paths(spark)
    exports = read_exports(spark, data_dir, ["youtube", "trending"])
    thresholds = fit_thresholds(build_score_histogram(union_exports(exports))).first()
    start_stream = partial(
        trending.start_trending_labels,
        spark,
        landing_path,
        thresholds and thresholds.median_score,
        output_path,
    )
    backfill(
        exports["trending"],
        "fetched_at",
        make_landing_writer(landing_path),
        start_stream,
    )
    return trending.read_videos(spark, output_path)


def score_drafts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score draft requests as they arrive and return one response per valid request."""
    landing_path, output_path = _new_stream_paths(spark)
    start_stream = partial(
        drafts.start_draft_scoring,
        spark,
        landing_path,
        load_model(spark, data_dir, DRAFT_MODEL),
        output_path,
    )
    backfill(
        read_table(spark, data_dir, "draft_requests"),
        "received_at",
        make_landing_writer(landing_path),
        start_stream,
    )
    return drafts.read_responses(spark, output_path)


def stream_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, rejections, predicted classes and mean confidence by hour."""
    landing_path, output_path = _new_stream_paths(spark)
    start_stream = partial(
        drafts.start_traffic_monitor,
        spark,
        landing_path,
        load_model(spark, data_dir, DRAFT_MODEL),
        output_path,
    )
    backfill(
        read_table(spark, data_dir, "draft_requests"),
        "received_at",
        make_landing_writer(landing_path),
        start_stream,
    )
    return drafts.read_traffic(spark, output_path)


def stream_test_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the confusion matrix and F1 per model and platform incrementally as test scores are logged."""
    landing_path, output_path = _new_stream_paths(spark)
    start_stream = partial(
        scores.start_metrics_monitor,
        landing_path,
        read_post_archive(spark, data_dir),
        output_path,
    )
    backfill(
        read_table(spark, data_dir, "score_log"),
        "scored_at",
        make_landing_writer(landing_path),
        start_stream,
    )
    return scores.read_metrics(spark, output_path)


def _new_stream_paths(spark: SparkSession) -> tuple[str, str]:
    return new_scratch_path(spark, "landing"), new_scratch_path(spark, "stream")
