"""Tests that export parsing matches Python's csv module and that malformed files are skipped entirely.

The files built by these tests are synthetic, and many are deliberately corrupted.
"""

import csv
import io
import random

import pyarrow.parquet as pq
import pytest

from postlens.errors import MissingInputError
from postlens.frames import create_small_frame
from postlens.functions.cells import MISSING_TOKENS
from postlens.jobs.normalise import normalise_files
from postlens.operators.adapters import adapt_export, union_exports
from postlens.operators.labelling import label_posts
from postlens.plans import exports, labels, streams
from postlens.schema import LABELLED_POST_COLUMN_TYPES
from postlens.sources import folders
from postlens.sources.archive import unpack_archive, with_archived_names
from postlens.sources.csv_exports import (
    file_report,
    read_validated_records,
    read_records,
    stage_exports,
)
from postlens.sources.folders import list_files, read_files, scan_files
from postlens.sources.layouts import LAYOUTS
from tests.support import assert_rows_equal, collect_sorted_rows, write_files

FILES_SCHEMA = "file_id bigint, source_name string, file_name string, file_bytes binary"
TRENDING_HEADER = b"publish_time,tags,likes,comment_count,views\n"

csv.field_size_limit(10**7)


def parse_reference_file(source, file_name, content):
    """Parse a file with the csv module and return its status, missing headers and records in layout field order."""
    layout = LAYOUTS.get(source)
    if layout is None or "/" in file_name or not file_name.endswith(layout.suffix):
        return "ignored", None, []
    try:
        text = content.decode("utf-8-sig" if layout.encoding == "UTF-8" else "latin-1")
    except UnicodeDecodeError:
        return "malformed", None, []
    *rows, sentinel_row = filter(
        None,
        csv.reader(io.StringIO(text + "\nEND", newline=""), delimiter=layout.separator),
    )
    if sentinel_row != ["END"] or not rows or max(map(len, rows)) > len(rows[0]):
        return "malformed", None, []
    header, *records = rows
    if missing_headers := [
        field.header for field in layout.required if field.header not in header
    ]:
        return "missing_column", ",".join(missing_headers), []
    row_dicts = [
        {
            name: value
            for name, value in zip(header, record)
            if value not in MISSING_TOKENS
        }
        for record in records
    ]
    return (
        "read",
        None,
        [
            [
                row.get(f.header) if f.header in header else f.stand_in
                for f in layout.fields
            ]
            for row in row_dicts
        ],
    )


def build_expected_report(files):
    parse_results = (parse_reference_file(*file[1:]) for file in files)
    return [
        (*file[:3], status, len(records), missing_headers)
        for file, (status, missing_headers, records) in zip(files, parse_results)
    ]


def build_expected_records(files, source):
    return [
        (*file[:3], *record)
        for file in files
        if file[1] == source
        for record in parse_reference_file(*file[1:])[2]
    ]


def make_records_df(spark, files, source):
    fields_ddl = ", ".join(f"{field.name} string" for field in LAYOUTS[source].fields)
    return create_small_frame(
        spark,
        build_expected_records(files, source),
        FILES_SCHEMA.replace("file_bytes binary", fields_ddl),
    )


def make_random_file(rng, file_id):
    source = rng.choice(list(LAYOUTS))
    layout = LAYOUTS[source]
    headers = [
        name
        for name in [*(field.header for field in layout.fields), "extra"]
        if rng.random() > 0.04
    ]
    rng.shuffle(headers)
    unquoted = ["12", " 7 ", "", "NA", "é", "a\\", 'say "hi"', "\x85"]
    quoted = ['"NA"', '""', '"a,b;c"', '"x\ny\r\n\nz"', '"""q"""', '"a"|"b"', '"\\"']
    lines = [layout.separator.join(rng.choice([name, f'"{name}"']) for name in headers)]
    for _ in range(rng.randrange(6)):
        n_fields = rng.choices(
            [len(headers), 0, 1, 3, len(headers) + 1], [30, 3, 3, 3, 1]
        )[0]
        lines.append(layout.separator.join(rng.choices(unquoted + quoted, k=n_fields)))
    newline = rng.choice(["\n", "\r\n"])
    text = (
        rng.choice(["", newline])
        + newline.join(lines)
        + rng.choices(["", newline, newline + '"cut'], [8, 8, 1])[0]
    )
    encoding = (
        rng.choices(["utf-8", "utf-8-sig", "latin-1"], [6, 3, 1])[0]
        if layout.encoding == "UTF-8"
        else "latin-1"
    )
    return file_id, source, f"{file_id}{layout.suffix}", text.encode(encoding)


@pytest.fixture(scope="module")
def odd_files():
    valid_csv = TRENDING_HEADER + b"2025-01-01,a|b,1,2,3\n"
    file_names = [
        "US_Videos.csv",
        "old/videos.csv",
        "../videos.csv",
        "/videos.csv",
        "a.json",
        "videos.csv.bak",
        "",
    ]
    file_names += [
        "_videos.csv",
        ".videos.csv",
        "a b+%41:é~[1]*videos.csv",
        "a.csv.gz",
        "動" * 100 + "videos.csv",
    ]
    edge_cases = [("trending", name, valid_csv) for name in file_names] + [
        ("trending", "empty_videos.csv", b""),
        ("trending", "blank_videos.csv", b"\r\n\n"),
        ("trending", "header_videos.csv", TRENDING_HEADER),
        ("trending", "bare_videos.csv", TRENDING_HEADER.strip()),
        (
            "trending",
            "long_videos.csv",
            TRENDING_HEADER
            + b'1,"'
            + b'x"",\n' * 50_000
            + b'",1,2,3\n'
            + b"1\n" * 20_000,
        ),
    ]
    rng = random.Random(3)
    return [make_random_file(rng, file_id) for file_id in range(400)] + [
        (-1 - i, *file) for i, file in enumerate(edge_cases)
    ]


@pytest.fixture(scope="module")
def archived_files(small_data):
    columns = ["file_id", "source_name", "file_name", "file_bytes"]
    archive = pq.read_table(f"{small_data}/export_files.parquet", columns=columns)
    return [tuple(row.values()) for row in archive.to_pylist()]


def test_file_report_matches_reference_on_edge_cases(spark, odd_files):
    files = [*odd_files, (999, "Trending", "videos.csv", TRENDING_HEADER)]
    expected = build_expected_report(files)
    assert {row[3] for row in expected} == {
        "read",
        "ignored",
        "malformed",
        "missing_column",
    }
    assert_rows_equal(
        file_report(create_small_frame(spark, files, FILES_SCHEMA)), expected
    )


@pytest.mark.parametrize("source", LAYOUTS)
def test_records_match_reference_on_edge_cases(spark, odd_files, source):
    assert_rows_equal(
        read_records(create_small_frame(spark, odd_files, FILES_SCHEMA), source),
        build_expected_records(odd_files, source),
    )


@pytest.mark.parametrize(
    "piece_bytes", [folders.PIECE_BYTES, 30], ids=["whole", "in_pieces"]
)
def test_unpacking_and_staging_preserve_edge_case_files(
    spark, odd_files, tmp_path, monkeypatch, piece_bytes
):
    monkeypatch.setattr(folders, "PIECE_BYTES", piece_bytes)
    archive_df = create_small_frame(spark, odd_files, FILES_SCHEMA)
    root = tmp_path / "export root é"
    assert unpack_archive(archive_df, str(root)) == len(odd_files)
    assert {path.name for path in root.iterdir()} == set(LAYOUTS)
    unpacked = sorted(path.read_bytes() for path in root.rglob("*") if path.is_file())
    assert unpacked == sorted(file[3] for file in odd_files)
    staged = stage_exports(
        read_files(
            with_archived_names(list_files(spark, str(root)), archive_df), str(root)
        )
    )
    assert_rows_equal(staged.report, build_expected_report(odd_files))
    for source, records_df in staged.records.items():
        assert_rows_equal(
            records_df,
            [record[:-1] for record in build_expected_records(odd_files, source)],
        )


def test_archive_queries_match_reference(spark, small_data, archived_files):
    def make_expected_df(source):
        return make_records_df(spark, archived_files, source)

    expected_report = build_expected_report(archived_files)
    assert_rows_equal(exports.export_file_report(spark, small_data), expected_report)
    expected_skipped = [
        (*row[:4], row[5]) for row in expected_report if row[3] != "read"
    ]
    assert_rows_equal(exports.skipped_export_files(spark, small_data), expected_skipped)
    for query, expected_df in [
        (exports.read_facebook_files, make_expected_df("facebook")),
        (exports.read_tiktok_files, make_expected_df("tiktok")),
        (exports.read_twitter_files, make_expected_df("twitter")),
        (exports.read_trending_folder, make_expected_df("trending")),
        (
            exports.adapt_youtube_files,
            adapt_export(make_expected_df("youtube"), "youtube", ["file_id"]),
        ),
    ]:
        actual_df = query(spark, small_data)
        assert_rows_equal(
            actual_df, collect_sorted_rows(expected_df.select(actual_df.columns))
        )


def test_archive_jobs_match_reference(spark, small_data, archived_files):
    posts_df = union_exports(
        {source: make_records_df(spark, archived_files, source) for source in LAYOUTS},
        ["file_id"],
    )
    assert_rows_equal(
        labels.normalise_files_job(spark, small_data),
        collect_sorted_rows(label_posts(posts_df).select(*LABELLED_POST_COLUMN_TYPES)),
    )
    ingested_df = streams.stream_ingest_files(spark, small_data)
    assert_rows_equal(
        ingested_df, collect_sorted_rows(posts_df.select(ingested_df.columns))
    )


def test_scan_reports_every_file_and_bounds_chunk_size(spark, tmp_path, monkeypatch):
    for limit_name, n_bytes in {
        "PIECE_BYTES": 1_000,
        "MAX_RECORD_BYTES": 3_000,
        "TASK_BYTES": 30_000,
    }.items():
        monkeypatch.setattr(folders, limit_name, n_bytes)
    single_row_csv = TRENDING_HEADER + b",,1,2,3\n"
    extra_rows = b",,1,2,3\n" * 5_000
    cases = {
        **dict.fromkeys(
            ["_videos.csv", ".videos.csv", "2025-03-01T10:00 videos.csv"],
            (single_row_csv, "read", 1),
        ),
        "large_videos.csv": (single_row_csv + extra_rows, "read", 5_001),
        "empty_videos.csv": (b"", "malformed", 0),
        "bad_start_videos.csv": (
            single_row_csv + b",,,,,,\n" + extra_rows,
            "malformed",
            0,
        ),
        "bad_end_videos.csv": (
            single_row_csv + extra_rows + b",,,,,,\n",
            "malformed",
            0,
        ),
        "open_quote_videos.csv": (
            single_row_csv + b'"' + extra_rows,
            "oversized_record",
            0,
        ),
        "videos.bak": (single_row_csv + extra_rows, "ignored", 0),
    }
    contents = {f"trending/{name}": content for name, (content, *_) in cases.items()}
    for source, layout in list(LAYOUTS.items())[:-1]:
        contents[f"{source}/_a.csv"] = layout.separator.join(
            field.header for field in layout.fields
        ).encode()
    root = write_files(tmp_path / "in", contents)

    assert normalise_files(spark, root, str(tmp_path / "out")).posts.count() == 5_004
    report_df = spark.read.parquet(str(tmp_path / "out" / "file_report")).filter(
        "source_name = 'trending'"
    )
    assert_rows_equal(
        report_df["file_name", "status", "n_records"],
        [(name, *expected) for name, (_, *expected) in cases.items()],
    )
    assert (
        scan_files(spark, root).selectExpr("max(length(file_bytes))").first()[0] < 2_000
    )


def test_file_deleted_after_listing_is_reported_as_unreadable(spark, tmp_path):
    listing_df = create_small_frame(
        spark, [("tiktok", "a.csv", "tiktok/a.csv", 9)], folders.LISTING_SCHEMA
    )
    assert_rows_equal(
        file_report(read_files(listing_df, str(tmp_path))),
        [("tiktok", "a.csv", "unreadable", 0, None)],
    )


def test_writes_report_then_raises_when_no_file_is_usable(spark, tmp_path):
    root = write_files(
        tmp_path / "in", {"trending/XXvideos.csv": b"likes,views\n1,2\n"}
    )
    with pytest.raises(MissingInputError, match="No usable export file for: trending"):
        read_validated_records(
            scan_files(spark, root), "trending", str(tmp_path / "out")
        )
    report_df = spark.read.parquet(str(tmp_path / "out" / "file_report"))
    assert collect_sorted_rows(report_df) == [
        (
            "trending",
            "XXvideos.csv",
            "missing_column",
            0,
            "publish_time,tags,comment_count",
        )
    ]


def test_normalise_error_lists_all_missing_sources(spark, tmp_path):
    root = write_files(tmp_path / "in", {"trending/USvideos.csv": TRENDING_HEADER})
    with pytest.raises(
        MissingInputError, match="facebook, tiktok, twitter, youtube\\."
    ):
        normalise_files(spark, root, str(tmp_path / "out"))
    assert scan_files(spark, root, ["facebook"]).count() == 0
    with pytest.raises(MissingInputError, match="No export folder"):
        normalise_files(spark, str(tmp_path / "nowhere"), str(tmp_path / "out"))
