"""Queries that read the raw export files and map the export tables to the common post schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from postlens.operators.adapters import adapt_export, union_exports
from postlens.operators.profiles import defaulted_cells
from postlens.schema import KEY_COLUMN
from postlens.sources.archive import unpack_archive, with_archived_names
from postlens.sources.csv_exports import (
    file_report,
    read_validated_records,
    read_records,
    select_skipped_files,
)
from postlens.sources.folders import list_files, read_files
from postlens.sources.layouts import LAYOUTS, SOURCES
from postlens.sources.tables import read_exports, read_table
from postlens.storage import new_scratch_path


def unpack_exports(
    spark: SparkSession, data_dir: str, sources: Sequence[str] = SOURCES
) -> str:
    """Unpack the archived files of ``sources`` into a new export root in shared storage and return its path."""
    root = new_scratch_path(spark, "exports")
    unpack_archive(
        read_table(spark, data_dir, "export_files").filter(
            col("source_name").isin(*sources)
        ),
        root,
    )
    return root


def export_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each archived export file is read, ignored or skipped, and why."""
    archive = read_table(spark, data_dir, "export_files")
    return file_report(
        archive.select("file_id", "source_name", "file_name", "file_bytes")
    )


def skipped_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the skipped files in the five export folders with the reason, including empty and non-export files."""
    return select_skipped_files(
        file_report(_unpack_and_read_files(spark, data_dir, *SOURCES))
    )


def read_facebook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the semicolon-delimited Facebook page exports into named string columns."""
    return _read_file_records(spark, data_dir, "facebook")


def read_tiktok_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the TikTok exports into named string columns."""
    return _read_file_records(spark, data_dir, "tiktok")


def read_twitter_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the Latin-1 encoded Twitter exports into named string columns."""
    return _read_file_records(spark, data_dir, "twitter")


def read_trending_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the per-country trending files. Invalid files are reported and skipped entirely."""
    files = _unpack_and_read_files(spark, data_dir, "trending")
    return read_validated_records(
        files, "trending", new_scratch_path(spark, "trending")
    ).drop("source_name", "file_id")


def adapt_youtube_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the YouTube export files to the post schema, including files without a tags column."""
    return adapt_export(
        _read_file_records(spark, data_dir, "youtube"), "youtube", ["file_id"]
    )


def defaulted_cells_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing or invalid values that fall back to a default in each numeric or time column."""
    return defaulted_cells(read_exports(spark, data_dir))


def adapt_facebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map Facebook page metrics to the post schema."""
    return _read_and_adapt_export(spark, data_dir, "facebook")


def adapt_tiktok(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map TikTok videos to the post schema."""
    return _read_and_adapt_export(spark, data_dir, "tiktok")


def adapt_twitter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map tweets to the post schema."""
    return _read_and_adapt_export(spark, data_dir, "twitter")


def adapt_youtube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map YouTube videos to the post schema."""
    return _read_and_adapt_export(spark, data_dir, "youtube")


def adapt_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map trending listings to the post schema, retaining the country column."""
    return _read_and_adapt_export(spark, data_dir, "trending", "country")


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the posts from all five export tables without filtering."""
    return union_exports(read_exports(spark, data_dir), [KEY_COLUMN])


def _read_and_adapt_export(
    spark: SparkSession, data_dir: str, source: str, *extra_columns: str
) -> DataFrame:
    return adapt_export(
        read_table(spark, data_dir, LAYOUTS[source].table),
        source,
        [KEY_COLUMN, *extra_columns],
    )


def _read_file_records(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    return read_records(_unpack_and_read_files(spark, data_dir, source), source).drop(
        "source_name", "file_name"
    )


def _unpack_and_read_files(
    spark: SparkSession, data_dir: str, *sources: str
) -> DataFrame:
    root = unpack_exports(spark, data_dir, sources)
    archive = read_table(spark, data_dir, "export_files")
    return read_files(
        with_archived_names(list_files(spark, root, sources), archive), root
    )
