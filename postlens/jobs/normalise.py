"""Normalise the five exports into a single table of posts labelled HIGH or LOW."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from postlens.operators.adapters import union_exports
from postlens.operators.labelling import (
    count_posts_by_stage,
    fit_thresholds,
    label_posts,
    build_source_histogram,
)
from postlens.schema import KEY_COLUMN, SCORE_COLUMN
from postlens.sources.csv_exports import require_usable_files, stage_exports
from postlens.sources.folders import scan_files
from postlens.sources.layouts import SOURCES
from postlens.sources.tables import write_posts_csv
from postlens.storage import write_table

log = logging.getLogger(__name__)

POSTS_CSV = "labelled_posts.csv"
POSTS_TABLE = "labelled_posts.parquet"


@dataclass(frozen=True)
class NormalisationResult:
    """Labelled posts, stage counts and platform summary, all read back from the output directory."""

    posts: DataFrame
    stage_counts: DataFrame
    platform_summary: DataFrame


def normalise_files(
    spark: SparkSession, export_root: str, output_dir: str
) -> NormalisationResult:
    """Label the posts in the CSV files under ``export_root``, which has one subdirectory per source.

    Writes ``labelled_posts.csv``, ``stage_counts``, ``platform_summary`` and a ``file_report`` with the reason for
    each skipped file. Raises after writing that report if a source has no usable files.
    """
    staged_exports = stage_exports(scan_files(spark, export_root))
    require_usable_files(write_table(staged_exports.report, output_dir, "file_report"))
    return _label_and_report(
        union_exports(staged_exports.records),
        output_dir,
        lambda df: write_posts_csv(df, output_dir, POSTS_CSV),
    )


def normalise_tables(
    exports: Mapping[str, DataFrame], output_dir: str
) -> NormalisationResult:
    """Label the posts in the staged export tables (keyed by source), preserving ``source_name`` and ``post_id``.

    Writes ``labelled_posts.parquet``, ``stage_counts`` and ``platform_summary``.
    """
    return _label_and_report(
        union_exports(exports, [KEY_COLUMN]),
        output_dir,
        lambda df: write_table(df, output_dir, POSTS_TABLE),
    )


def _label_and_report(
    posts_df: DataFrame, output_dir: str, write_posts: Callable[[DataFrame], DataFrame]
) -> NormalisationResult:
    histogram_df = build_source_histogram(posts_df)
    summary_df = write_table(
        fit_thresholds(histogram_df), output_dir, "platform_summary"
    )
    stage_counts_df = write_table(
        count_posts_by_stage(histogram_df, summary_df, SOURCES),
        output_dir,
        "stage_counts",
    )
    if log.isEnabledFor(logging.INFO):
        for row in sorted(stage_counts_df.collect()):
            log.info("%s: %d loaded, %d with engagement, %d kept", *row)
        for row in sorted(summary_df.collect()):
            log.info("%s: cap %.1f, median %.1f, %d LOW, %d HIGH", *row)
    return NormalisationResult(
        write_posts(label_posts(posts_df, summary_df).drop(SCORE_COLUMN)),
        stage_counts_df,
        summary_df,
    )
