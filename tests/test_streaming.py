"""Streaming output is independent of micro-batch boundaries, restarts and batch replays."""

import queue
from datetime import date, datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from postlens.frames import create_small_frame
from postlens.models.drafts import build_responses
from postlens.models.store import DRAFT_MODEL, load_model
from postlens.operators.requests import (
    REQUEST_SCHEMA,
    select_valid_drafts,
    validate_and_deduplicate,
)
from postlens.operators.score_log import SCORE_LOG_SCHEMA
from postlens.streaming import drafts, ingest, runner, scores, tables, trending
from postlens.streaming.runner import TriggerConfig
from tests.support import (
    assert_rows_equal,
    make_draft_payload,
    collect_sorted_rows,
    write_files,
)

ONE_FILE_PER_BATCH = TriggerConfig(max_files_per_batch=1)

REQUEST_BATCHES = [
    [
        (1, datetime(2025, 7, 1, 9, 5), make_draft_payload()),
        (2, datetime(2025, 7, 1, 9, 59), None),
    ],
    [
        (3, datetime(2026, 1, 1, 0, 0), make_draft_payload(post_hour=99)),
        (4, datetime(2026, 1, 1, 0, 1), make_draft_payload(follower_count=9)),
    ],
    [
        (1, datetime(2025, 7, 1, 9, 5), make_draft_payload()),
        (5, datetime(2025, 7, 1, 9, 0), make_draft_payload(follower_count=10**6)),
    ]
    * 2,
]


@pytest.fixture
def folders(tmp_path):
    return str(tmp_path / "landing"), str(tmp_path / "output")


@pytest.fixture
def run_with_a_crash(monkeypatch):
    """Write and process one input batch at a time. The second batch fails after writing output but before committing."""

    def run(module, start_query, write_batch, batches):
        def start_failing_query(stream_df, process_batch, *args):
            def process_then_fail(batch_df, batch_id):
                process_batch(batch_df, batch_id)
                raise InterruptedError

            return runner.start(stream_df, process_then_fail, *args)

        for index, batch in enumerate(batches):
            write_batch(batch)
            if index == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="InterruptedError"
                ):
                    patch.setattr(module, "start", start_failing_query)
                    start_query().awaitTermination()
            else:
                start_query().awaitTermination()

    return run


def append_to_landing(spark, landing, schema, rows):
    create_small_frame(spark, rows, schema).coalesce(1).write.parquet(
        landing, mode="append"
    )


def make_all_requests_df(spark):
    return create_small_frame(spark, sum(REQUEST_BATCHES, []), REQUEST_SCHEMA)


def test_each_valid_draft_gets_exactly_one_response(
    spark, tiny_data, folders, run_with_a_crash
):
    (landing, output), model = folders, load_model(spark, tiny_data, DRAFT_MODEL)
    start_query = partial(
        drafts.start_draft_scoring, spark, landing, model, output, ONE_FILE_PER_BATCH
    )
    run_with_a_crash(
        drafts,
        start_query,
        partial(append_to_landing, spark, landing, REQUEST_SCHEMA),
        REQUEST_BATCHES,
    )
    expected = collect_sorted_rows(
        build_responses(
            select_valid_drafts(validate_and_deduplicate(make_all_requests_df(spark))),
            model,
        )
    )
    assert [row[0] for row in expected] == [1, 4, 5]
    assert_rows_equal(drafts.read_responses(spark, output), expected)
    quarantine_df = drafts.read_quarantine(spark, output)
    assert_rows_equal(
        quarantine_df.select("request_id", "errors"), [(2, "payload"), (3, "post_hour")]
    )


def test_late_requests_update_their_event_time_hour(
    spark, tiny_data, folders, run_with_a_crash
):
    (landing, output), model = folders, load_model(spark, tiny_data, DRAFT_MODEL)
    start_query = partial(
        drafts.start_traffic_monitor, spark, landing, model, output, ONE_FILE_PER_BATCH
    )
    run_with_a_crash(
        drafts,
        start_query,
        partial(append_to_landing, spark, landing, REQUEST_SCHEMA),
        REQUEST_BATCHES,
    )
    expected = collect_sorted_rows(
        drafts.aggregate_hourly_traffic(make_all_requests_df(spark), model)
    )
    assert [row[:4] for row in expected] == [
        (date(2025, 7, 1), 9, 3, 1),
        (date(2026, 1, 1), 0, 2, 1),
    ]
    assert_rows_equal(drafts.read_traffic(spark, output), expected)


def test_late_listing_is_counted_without_overwriting_newer_data(
    spark, folders, run_with_a_crash
):
    def make_listing(post_id, day, likes):
        return post_id, datetime(2025, 3, day), None, None, str(likes), "0", None

    batches = [
        [make_listing(1, 5, 50), make_listing(2, 5, 500), make_listing(3, 1, 9)],
        [make_listing(1, 9, 100), make_listing(2, 5, 99), make_listing(3, 2, 0)],
        [make_listing(1, 2, 9_000), make_listing(1, 9, 100)],
    ]
    landing, output = folders
    start_query = partial(
        trending.start_trending_labels,
        spark,
        landing,
        100.0,
        output,
        ONE_FILE_PER_BATCH,
    )
    run_with_a_crash(
        trending,
        start_query,
        partial(append_to_landing, spark, landing, trending.LISTING_SCHEMA),
        batches,
    )
    expected = [
        (1, 4, date(2025, 3, 9), 100, 1),
        (2, 2, date(2025, 3, 5), 500, 1),
        (3, 2, date(2025, 3, 2), 0, None),
    ]
    assert_rows_equal(trending.read_videos(spark, output), expected)
    no_threshold_df = trending.get_latest_engagement(spark.read.parquet(landing), None)
    assert_rows_equal(no_threshold_df, [(*row[:4], None) for row in expected])


def test_each_logged_score_is_counted_exactly_once(spark, folders, run_with_a_crash):
    def make_score(score_id, post_id, p_high, phase="test"):
        return score_id, "m", phase, None, post_id, p_high, None

    post_rows = [(1, "a", 1), (2, "a", 0), (3, None, 0)]
    posts_df = create_small_frame(
        spark, post_rows, "post_id bigint, platform string, engagement_class int"
    )
    batches = [
        [
            make_score(9, 1, 0.9, "valid"),
            make_score(8, 1, None),
            make_score(7, 404, 0.9),
        ],
        [make_score(1, 1, 0.9), make_score(2, 2, 0.9), make_score(3, 3, 0.5)],
        [make_score(1, 1, 0.9), make_score(4, 1, 0.9), make_score(5, 1, 0.1)],
    ]
    landing, output = folders
    start_query = partial(
        scores.start_metrics_monitor, landing, posts_df, output, ONE_FILE_PER_BATCH
    )
    run_with_a_crash(
        scores,
        start_query,
        partial(append_to_landing, spark, landing, SCORE_LOG_SCHEMA),
        batches,
    )
    assert_rows_equal(
        scores.read_metrics(spark, output),
        [("m", "a", 2, 1, 1, 0, 2 / 3), ("m", "unknown", 0, 0, 0, 1, 0.0)],
    )


def test_metrics_monitor_reads_constant_number_of_files_per_batch(
    spark, folders, monkeypatch
):
    (landing, output), n_files_read = folders, []

    def upsert_spy(table_path, keys, totals_df, batch_id):
        n_files_read.append(len(totals_df.inputFiles()))
        tables.upsert_batch(table_path, keys, totals_df, batch_id)

    monkeypatch.setattr(scores, "upsert_batch", upsert_spy)
    score_log_df = create_small_frame(
        spark,
        [(score_id, "m", "test", None, 1, 0.9, None) for score_id in range(20)],
        SCORE_LOG_SCHEMA,
    )
    score_log_df.write.option("maxRecordsPerFile", 1).parquet(landing)
    posts_df = create_small_frame(
        spark, [(1, "a", 1)], "post_id bigint, platform string, engagement_class int"
    )
    scores.start_metrics_monitor(
        landing, posts_df, output, ONE_FILE_PER_BATCH
    ).awaitTermination()
    assert n_files_read[1] > 0 and n_files_read[1:] == [n_files_read[1]] * 19
    assert_rows_equal(
        scores.read_metrics(spark, output), [("m", "a", 20, 0, 0, 0, 1.0)]
    )


def test_files_are_ingested_exactly_once_and_skipped_files_are_recorded(
    spark, tmp_path, folders, run_with_a_crash
):
    # Synthetic export files, some intentionally malformed.
    header = b"publishedAt,likes,comment_count,view_count\n"
    batches = [
        {"youtube/a.csv": header + b",1,0,5\n,1,0,5\n"},
        {
            "youtube/_b.csv": header + b",0,0,5\n",
            "youtube/cut.csv": header + b',7,0,"5',
        },
        {
            "youtube/empty.csv": b"",
            "youtube/notes.txt": b"x",
            "tiktok/c.csv": header,
            "stray.csv": header,
        },
        {"youtube/alone.CSV": header},
    ]
    landing, output = folders
    start_query = partial(ingest.start_file_ingest, spark, landing, output)
    run_with_a_crash(
        ingest, start_query, partial(write_files, tmp_path / "landing"), batches
    )
    posts_df = ingest.read_ingested_posts(spark, output)
    assert_rows_equal(
        posts_df.select("file_name", "engagement_score"),
        [("a.csv", 1), ("a.csv", 1), ("_b.csv", 0)],
    )
    expected_statuses = {
        "cut.csv": "malformed",
        "empty.csv": "malformed",
        "notes.txt": "ignored",
        "c.csv": "missing_column",
    }
    skipped_df = ingest.read_skipped_files(spark, output).select("file_name", "status")
    assert_rows_equal(
        skipped_df,
        [
            *expected_statuses.items(),
            ("stray.csv", "ignored"),
            ("alone.CSV", "ignored"),
        ],
    )


def test_running_ingest_discovers_and_reads_only_new_files(
    spark, tmp_path, folders, monkeypatch
):
    (landing, output), opened_files, original_read_files = (
        folders,
        queue.Queue(),
        ingest.read_files,
    )

    def read_files_spy(listing_df, root):
        opened_files.put([file.file_name for file in listing_df.collect()])
        return original_read_files(listing_df, root)

    monkeypatch.setattr(ingest, "read_files", read_files_spy)
    write_files(tmp_path / "landing", {"youtube/a.csv": b""})
    query = ingest.start_file_ingest(
        spark, landing, output, TriggerConfig(interval="1 second")
    )
    try:
        assert opened_files.get(timeout=120) == ["a.csv"]
        write_files(tmp_path / "landing", {"youtube/b.csv": b""})
        assert opened_files.get(timeout=120) == ["b.csv"]
    finally:
        query.stop()


def test_read_upserted_scans_only_latest_snapshot_and_later_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "BATCHES_PER_SNAPSHOT", 3)
    table_path = str(tmp_path / "table")
    for batch_id in range(8):
        tables.upsert_batch(
            table_path,
            ["key"],
            create_small_frame(spark, [(batch_id % 7, batch_id)], "key int, n int"),
            batch_id,
        )
    current_df = tables.read_upserted(spark, table_path, ["key"])
    assert_rows_equal(current_df, [(0, 7), *((key, key) for key in range(1, 7))])
    scanned_partitions = {
        "/".join(path.split("/")[-3:-1]) for path in current_df.inputFiles()
    }
    assert scanned_partitions == {
        "table_snapshots/batch_id=5",
        "table/batch_id=6",
        "table/batch_id=7",
    }
