"""Queries that compute high-engagement thresholds and label the exported posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from postlens.jobs.normalise import normalise_files, normalise_tables
from postlens.jobs.relabel import LabelledTable
from postlens.operators import labelling
from postlens.operators.adapters import union_exports
from postlens.plans.exports import unpack_exports
from postlens.schema import KEY_COLUMN, SCORE_COLUMN
from postlens.sources.layouts import SOURCES
from postlens.sources.tables import read_exports
from postlens.storage import materialise, new_scratch_path

INCREMENTAL_LOAD_CUTOFF = "2025-06-01"


def normalise_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise and label the archived CSV exports, write the posts to CSV and read them back."""
    return normalise_files(
        spark, unpack_exports(spark, data_dir), new_scratch_path(spark, "normalise")
    ).posts


def normalise_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise and label the five export tables, retaining each post's source and id."""
    return normalise_tables(
        read_exports(spark, data_dir), new_scratch_path(spark, "normalise")
    ).posts


def trim_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post that has engagement, with its platform's outlier cap and a flag for being within it."""
    return labelling.mark_outliers(_read_engagement_scores(spark, data_dir, KEY_COLUMN))


def platform_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the outlier cap, median and LOW/HIGH post counts for each platform."""
    return labelling.fit_thresholds(
        labelling.build_score_histogram(_read_engagement_scores(spark, data_dir))
    )


def approx_platform_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each platform's outlier cap and median in a single pass."""
    return labelling.estimate_thresholds(_read_engagement_scores(spark, data_dir))


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per source after loading, after dropping posts without engagement, and after trimming outliers."""
    histogram = labelling.build_source_histogram(
        _read_engagement_scores(spark, data_dir)
    )
    return labelling.count_posts_by_stage(
        histogram, labelling.fit_thresholds(histogram), SOURCES
    )


def global_vs_platform_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the labels per platform that would change if the global median were the threshold."""
    return labelling.compare_with_global_median(
        _read_engagement_scores(spark, data_dir)
    )


def label_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label posts against their account's median, excluding outliers and posts without engagement."""
    inliers = labelling.mark_outliers(
        _read_engagement_scores(spark, data_dir, KEY_COLUMN, "account_id")
    ).filter("is_kept")
    posts = materialise(
        inliers.select(
            "source_name", KEY_COLUMN, "platform", "account_id", SCORE_COLUMN
        )
    )
    labelled = labelling.label_by_group_median(posts, ["platform", "account_id"])
    return labelled.withColumnsRenamed(
        {"group_median": "account_median", "group_class": "account_class"}
    )


def relabel_after_new_exports(
    spark: SparkSession, data_dir: str, cutoff: str = INCREMENTAL_LOAD_CUTOFF
) -> DataFrame:
    """Label the exports fetched before ``cutoff``, merge the later ones and return that merge's row-level changes."""
    exports = read_exports(spark, data_dir)
    is_before_cutoff = col("fetched_at") < lit(cutoff).cast("timestamp_ntz")
    table = LabelledTable(spark, new_scratch_path(spark, "labelled"))
    for load_name, load_filter in (
        ("earlier", is_before_cutoff),
        ("later", ~is_before_cutoff),
    ):
        table.merge(
            load_name,
            {source: export.filter(load_filter) for source, export in exports.items()},
        )
    return table.last_changes()


def _read_engagement_scores(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return union_exports(read_exports(spark, data_dir), extra_columns).select(
        "source_name", *extra_columns, "platform", SCORE_COLUMN
    )
