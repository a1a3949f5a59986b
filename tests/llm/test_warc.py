"""Test WARC archives against a sequential reference parser and verify exact round trips at every split offset.

All pages and archives are synthetic, and some are intentionally corrupted.
"""

import base64
import gzip
import hashlib
import re

import pytest

from postlens.errors import InvalidInputError
from postlens.frames import create_small_frame
from postlens.llm import queries, warc_reader
from postlens.llm.warc_reader import header_field, read_records
from postlens.llm.warc_writer import write_archives
from tests.llm.support import EDGE_CASE_TEXTS, read_table_rows
from tests.support import assert_rows_equal, write_files

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_warc_record(block, claimed=None):
    content_length = len(block) if claimed is None else claimed
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length: %d\r\n\r\n%s\r\n\r\n"
        % (content_length, block)
    )


def parse_sequentially(content):
    while content:
        header, content = content.split(b"\r\n\r\n", 1)
        fields = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode()))
        content_length = int(fields["Content-Length"])
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and content[content_length : content_length + 4] == b"\r\n\r\n"
        )
        yield fields, content[:content_length].split(b"\r\n\r\n", 1)[1]
        content = content[content_length + 4 :]


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


EMBEDDED_RECORD = make_warc_record(b"decoy")
# Blocks with embedded WARC magic bytes: complete records, consecutive records, and one that ends exactly where
# the enclosing record does.
EDGE_CASE_BLOCKS = [
    b"plain",
    b"",
    EMBEDDED_RECORD,
    b"\n" + EMBEDDED_RECORD * 9,
    b"\n" + EMBEDDED_RECORD[:-4],
    b"decoy",
    b"\n" + make_warc_record(b"", 10**12) + make_warc_record(b"", 3) + b"WARC/1.",
    b"\xff\xf0\r\n\r\n\nWARC/1.1\r\n\r\n\r\n",
    make_warc_record(make_warc_record(EMBEDDED_RECORD)),
    b"plain",
    b"ends\r\n\r",
]


@pytest.fixture
def split_bytes(spark):
    yield lambda size: spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_ignores_embedded_magic_bytes_at_any_split_offset(
    spark, tmp_path, split_bytes, monkeypatch
):
    monkeypatch.setattr(warc_reader, "CELL_BYTES", 100)
    files = {
        f"{offset}.warc": [b"x" * offset, *EDGE_CASE_BLOCKS]
        for offset in range(0, 60, 3)
    }
    root = write_files(
        tmp_path,
        {
            name: b"".join(map(make_warc_record, blocks))
            for name, blocks in files.items()
        },
    )
    split_bytes(331)
    records_df = read_records(spark, root).selectExpr(
        "substring_index(file, '/', -1)", "record_type", "payload"
    )
    assert_rows_equal(
        records_df,
        [
            (name, "resource", block)
            for name, blocks in files.items()
            for block in blocks
        ],
    )


def test_reads_thousands_of_records_with_embedded_magic_bytes(spark, tmp_path):
    blocks = [b"%d\n%s" % (number, EMBEDDED_RECORD) for number in range(3_000)]
    root = write_files(tmp_path, {"a.warc": b"".join(map(make_warc_record, blocks))})
    assert_rows_equal(read_records(spark, root).select("block"), zip(blocks))


def test_reads_gzip_members_and_empty_files_without_broadcast(
    spark, tmp_path, beyond_broadcast
):
    members = b"".join(
        gzip.compress(make_warc_record(block)) for block in EDGE_CASE_BLOCKS[:5]
    )
    root = write_files(tmp_path, {"a.warc.gz": members, "empty.warc": b""})
    assert_rows_equal(
        read_records(spark, root).select("block"),
        [(block,) for block in EDGE_CASE_BLOCKS[:5]],
    )


def test_corrupt_archive_raises_if_strict_and_returns_valid_prefix_otherwise(
    spark, tmp_path
):
    valid_record = make_warc_record(b"good")
    corrupt_files = {
        "cut.warc": valid_record + make_warc_record(b"cut off")[:-6],
        "long.warc": valid_record + make_warc_record(b"x", 9) + valid_record,
        "text.txt": b"hi",
    }
    root = write_files(tmp_path, corrupt_files)
    with pytest.raises(InvalidInputError, match="cut.warc breaks off"):
        read_records(spark, root)
    assert_rows_equal(
        read_records(spark, root, strict=False).select("block"), [(b"good",)] * 2
    )


def test_pages_round_trip_exactly(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        EMBEDDED_RECORD.decode(),
        "\n" + EMBEDDED_RECORD.decode() * 3,
        "<p>long</p>" * 400_000,
    ]
    rows = [
        (i, f"http://example.org/WARC/1.0 {i}\r\nX: é", text)
        for i, text in enumerate(texts)
    ]
    write_archives(
        create_small_frame(spark, rows, PAGES_SCHEMA).repartition(2),
        str(tmp_path / "out"),
    )
    expected = [
        (f"http://example.org/WARC/1.0%20{i}%0D%0AX:%20é", text.encode())
        for i, text in enumerate(texts)
    ]
    assert_rows_equal(
        read_records(spark, str(tmp_path / "out")).select("target_uri", "payload"),
        expected,
    )

    parsed = [
        record
        for file in (tmp_path / "out").glob("part-*")
        for record in parse_sequentially(file.read_bytes())
    ]
    assert sorted(
        (fields["WARC-Target-URI"], payload) for fields, payload in parsed
    ) == sorted(expected)
    assert all(
        fields["WARC-Payload-Digest"] == f"sha1:{digest(payload)}"
        for fields, payload in parsed
    )


@pytest.mark.parametrize("min_revisit_bytes", [0, 1])
def test_duplicate_payloads_become_revisits_of_largest_page_id(
    spark, tmp_path, min_revisit_bytes
):
    rows = [
        (1, "u", "same"),
        (9, None, "same"),
        (9, None, "same"),
        (None, "u", "same"),
        (2, "u", None),
        (3, "u", ""),
    ]
    write_archives(
        create_small_frame(spark, [*rows, (1, "u", "other")], PAGES_SCHEMA),
        str(tmp_path / "out"),
        min_revisit_bytes,
    )
    id_columns = (
        header_field("header", name) for name in ("Page-ID", "Refers-To-Page-ID")
    )
    null_html_record = (
        ("2", None, "response", b"")
        if min_revisit_bytes
        else ("2", "3", "revisit", b"")
    )
    expected = [
        ("1", "9", "revisit", b""),
        (None, "9", "revisit", b""),
        *[("9", None, "response", b"same")] * 2,
    ]
    expected += [
        null_html_record,
        ("3", None, "response", b""),
        ("1", None, "response", b"other"),
    ]
    assert_rows_equal(
        read_records(spark, str(tmp_path / "out")).select(
            *id_columns, "record_type", "payload"
        ),
        expected,
    )

    headers = [
        fields
        for file in (tmp_path / "out").glob("part-*")
        for fields, _ in parse_sequentially(file.read_bytes())
    ]
    response_ids = {
        fields["WARC-Record-ID"]
        for fields in headers
        if fields["WARC-Type"] == "response"
    }
    assert {
        fields["WARC-Refers-To"]
        for fields in headers
        if fields["WARC-Type"] == "revisit"
    } <= response_ids


def test_deduplicates_skewed_payloads_without_broadcast(
    spark, tmp_path, beyond_broadcast
):
    rows = [
        (page_id, "u", "hot" if page_id % 3 == 0 else f"page {page_id // 2}")
        for page_id in range(600)
    ]
    write_archives(create_small_frame(spark, rows, PAGES_SCHEMA), str(tmp_path / "out"))
    canonical_ids = {html: page_id for page_id, _, html in rows}
    expected = [
        (str(page_id), html.encode() if canonical_ids[html] == page_id else b"")
        for page_id, _, html in rows
    ]
    records_df = read_records(spark, str(tmp_path / "out"))
    assert_rows_equal(
        records_df.select(header_field("header", "Page-ID"), "payload"), expected
    )


def test_warc_round_trip_report_matches_reference(spark, small_data):
    payloads = {
        page["page_id"]: (page["html"] or "").encode()
        for page in read_table_rows(small_data, "pages")
    }
    canonical_ids = {payload: page_id for page_id, payload in sorted(payloads.items())}
    refers_to = {
        page_id: None if canonical_ids[payload] == page_id else canonical_ids[payload]
        for page_id, payload in payloads.items()
    }
    expected = [
        (
            page_id,
            len(payload),
            digest(payload),
            "response" if refers_to[page_id] is None else "revisit",
            refers_to[page_id],
        )
        for page_id, payload in payloads.items()
    ]
    assert_rows_equal(queries.warc_round_trip(spark, small_data), expected)
