"""Tests for filtering, outlier trimming and labelling in full and incremental loads."""

from pathlib import Path

import numpy as np
import pytest

from postlens.errors import InvalidInputError, MissingInputError
from postlens.frames import create_small_frame
from postlens.jobs.normalise import normalise_tables
from postlens.jobs.relabel import LabelledTable
from postlens.operators import labelling
from postlens.operators.adapters import union_exports
from postlens.plans import labels
from tests.support import assert_rows_equal, make_export_df, collect_sorted_rows

SCORES = {
    "a": [0, 1, 2, 3, 100],
    "b": [5, 5, 5, 5],
    "c": [7],
    "d": [-1, 10, 20, 30, 40, 1000],
    "e": [0],
    None: [1, 2],
}


@pytest.fixture
def posts(spark):
    rows = [
        (platform, score) for platform, scores in SCORES.items() for score in scores
    ]
    return create_small_frame(spark, rows, "platform string, engagement_score bigint")


def load(spark, scores):
    return {
        "tiktok": make_export_df(
            spark, "tiktok", [{"video_like_count": str(score)} for score in scores]
        )
    }


def test_fits_thresholds_per_platform(posts, many_slices):
    expected = [
        ("a", 99.709, 2.0, 1, 2),
        ("b", 5.0, 5.0, 0, 4),
        ("c", 7.0, 7.0, 0, 1),
        ("d", 996.16, 25.0, 2, 2),
    ]
    assert_rows_equal(
        labelling.fit_thresholds(labelling.build_score_histogram(posts)),
        [*expected, (None, 1.999, 1.0, 0, 1)],
    )


def test_labels_median_ties_high_and_drops_unique_maximum(posts):
    expected = [
        ("a", 1, 0),
        ("a", 2, 1),
        ("a", 3, 1),
        *[("b", 5, 1)] * 4,
        ("c", 7, 1),
        (None, 1, 1),
    ]
    assert_rows_equal(
        labelling.label_posts(posts),
        [*expected, ("d", 10, 0), ("d", 20, 0), ("d", 30, 1), ("d", 40, 1)],
    )


def assert_sketch_is_close(thresholds_df, scores_pdf):
    for platform, n_engaged, cap, median in collect_sorted_rows(thresholds_df):
        values = np.sort(
            scores_pdf.loc[scores_pdf["platform"] == platform, "engagement_score"]
        )
        assert n_engaged == len(values)
        for estimate, population, quantile, relative_error in [
            (cap, values, 0.999, 1e-4),
            (median, values[values <= cap], 0.5, 1e-3),
        ]:
            ranks = np.flatnonzero(population == estimate) + 1
            assert (
                np.abs(ranks - quantile * len(population)).min()
                <= relative_error * len(population) + 1
            )


def test_approx_thresholds_stay_within_rank_error(spark):
    sizes_df = create_small_frame(
        spark,
        [(size,) for size in (1, 2, 3, 999, 1_000, 1_001, 2_500, 400_000)],
        "platform int",
    )
    posts_df = sizes_df.selectExpr(
        "platform", "explode(sequence(1L, platform)) AS engagement_score"
    ).repartition(8)
    assert_sketch_is_close(labelling.estimate_thresholds(posts_df), posts_df.toPandas())


def test_approx_thresholds_on_exports_stay_within_rank_error(spark, small_data):
    scores_pdf = labels.trim_outliers(spark, small_data).toPandas()
    assert_sketch_is_close(
        labels.approx_platform_thresholds(spark, small_data), scores_pdf
    )


def test_normalise_reports_counts_and_overwrites_on_rerun(spark, tmp_path):
    normalise_tables(load(spark, [9, 9, 9]), str(tmp_path))
    result = normalise_tables(load(spark, SCORES["a"]), str(tmp_path))
    assert collect_sorted_rows(
        result.posts.select("total_likes", "engagement_class")
    ) == [(1, 0), (2, 1), (3, 1)]
    empty_source_counts = [
        (source, 0, 0, 0) for source in ("facebook", "twitter", "youtube", "trending")
    ]
    assert_rows_equal(
        result.stage_counts,
        [("tiktok", 5, 4, 3), ("all", 5, 4, 3), *empty_source_counts],
    )
    assert_rows_equal(result.platform_summary, [("tiktok", 99.709, 2.0, 1, 2)])


def test_normalise_returns_empty_table_when_no_post_has_engagement(spark, tmp_path):
    result = normalise_tables(load(spark, [0, -3]), str(tmp_path))
    assert result.posts.count() == 0 and ("all", 2, 0, 0) in collect_sorted_rows(
        result.stage_counts
    )


def assert_matches_full_rebuild(spark, table, scores):
    rebuilt_df = labelling.label_posts(union_exports(load(spark, scores)))
    assert_rows_equal(
        table.posts().drop("post_id"),
        collect_sorted_rows(rebuilt_df.drop("engagement_score")),
    )


def test_merge_inserts_updates_and_deletes_rows_from_earlier_loads(spark, tmp_path):
    first_scores = [1, 20, 300, 4000]
    second_scores = [5000, 6000, 0]
    third_scores = [2] * 3000
    table = LabelledTable(spark, str(tmp_path))
    table.merge("first", load(spark, first_scores))
    unchanged_partition_files = set(
        Path(tmp_path, "posts/load_no=0/platform=tiktok/score_band=1").iterdir()
    )

    table.merge("second", load(spark, second_scores))
    changes_df = table.last_changes().select("engagement_score", "merge_action")
    expected = {
        1: "unchanged",
        20: "updated",
        300: "unchanged",
        4000: "inserted",
        5000: "inserted",
    }
    assert_rows_equal(changes_df, expected.items())
    assert all(path.exists() for path in unchanged_partition_files)

    table.merge("third", load(spark, third_scores))
    deleted_df = (
        table.last_changes()
        .where("merge_action = 'deleted'")
        .select("engagement_score")
    )
    assert_rows_equal(deleted_df, [(300,), (4000,), (5000,)])
    assert_matches_full_rebuild(
        spark, table, first_scores + second_scores + third_scores
    )

    mtimes_before = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}
    table.merge("second", load(spark, second_scores))
    assert mtimes_before == {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")
    }


def test_interrupted_merge_can_be_retried(spark, tmp_path, monkeypatch):
    table = LabelledTable(spark, str(tmp_path))
    original_rewrite = LabelledTable._rewrite
    table.merge("nothing", load(spark, [0]))
    assert table.posts().count() == 0
    table.merge("first", load(spark, [1, 2, 3, 4]))

    def rewrite_then_fail(*args):
        original_rewrite(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(LabelledTable, "_rewrite", rewrite_then_fail)
        table.merge("second", load(spark, [8, 9, 10]))
    with pytest.raises(MissingInputError, match="unfinished"):
        table.posts()
    with pytest.raises(InvalidInputError, match="'second' was stopped"):
        table.merge("third", load(spark, [5]))
    table.merge("second", load(spark, [8, 9, 10]))
    assert_matches_full_rebuild(spark, table, [1, 2, 3, 4, 8, 9, 10])
