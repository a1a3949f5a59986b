"""Write web pages as WARC 1.1 archives (ISO 28500) with deduplicated payloads.

Records are built with Spark SQL and written with Spark's text writer, so any Spark-supported storage works and
a failed task leaves no partial file.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    lit,
    lpad,
    md5,
    octet_length,
    regexp_replace,
    replace,
    sha1,
    struct,
    substring,
    transform,
    translate,
    when,
    xxhash64,
)

from postlens.llm.key_sets import KeySet
from postlens.llm.tasks import sanitise_text
from postlens.operators.lookups import join_group_stats
from postlens.storage import materialise_as_parquet

RESPONSE, REVISIT = "response", "revisit"
# Extension fields that link a record to its source table.
PAGE_ID_FIELD = "Page-ID"
REFERS_TO_FIELD = "Refers-To-Page-ID"
RECORDS_PER_FILE = 50_000

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_LINE_END = "\r\n"


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in upper-case base32, the convention for web archives."""

    def to_base32(hex_digest: Column) -> Column:
        groups = (
            lpad(conv(substring(hex_digest, start, 10), 16, 32), 8, "0")
            for start in (1, 11, 21, 31)
        )
        return translate(
            concat(*groups),
            "0123456789ABCDEFGHIJKLMNOPQRSTUV",
            "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        )

    # Wrap the hash in a single-element array so it is computed once instead of once per digit group.
    return transform(array(sha1(payload)), to_base32)[0]


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write one record per row to the new folder ``path``, with the UTF-8 encoded HTML as its payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest id becomes a response, and
    the others become revisits that refer to it and have no payload. Rows tied for the largest id are all responses,
    and null ids sort lowest. Null HTML is written as an empty payload, and a null URL as "about:blank".
    """
    payload = sanitise_text(html_column)
    rows = pages.select(
        col(id_column).alias("id"),
        _escape_uri(col(url_column)).alias("uri"),
        octet_length(payload).alias("n_bytes"),
        # SHA-1 collisions can be forged, so include a second hash in the deduplication key.
        struct(
            payload_digest(payload).alias("digest"), xxhash64(payload).alias("check")
        ).alias("content"),
        payload.alias("payload"),
    )
    digests = materialise_as_parquet(
        rows.filter(col("n_bytes") >= min_revisit_bytes).drop("payload"),
        "payload-digests",
    )
    groups = digests.groupBy("content").agg(
        F.max(struct("id", "uri")).alias("original"), count("*").alias("n_rows")
    )
    duplicates = join_group_stats(
        digests, groups.filter(col("n_rows") > 1), ["content"]
    )
    revisits = duplicates.filter(~col("id").eqNullSafe(col("original.id")))

    key = struct("id", "content.check").alias("key")
    responses = KeySet(revisits.select(key)).drop(rows.withColumn("key", key))
    records = responses.drop("key").unionByName(revisits, allowMissingColumns=True)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    writer = records.select(_format_record(date)).write.option(
        "maxRecordsPerFile", RECORDS_PER_FILE
    )
    writer.text(path, lineSep=2 * _LINE_END)


def _format_record(date: str) -> Column:
    """Format a WARC record, excluding its two trailing CRLFs."""
    is_revisit = col("original").isNotNull()
    digest = col("content.digest")
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": col("n_bytes"),
        },
    )
    fields = {
        "WARC-Type": when(is_revisit, REVISIT).otherwise(RESPONSE),
        "WARC-Record-ID": _record_id(col("id"), col("uri"), digest, date),
        "WARC-Date": lit(date),
        "WARC-Target-URI": col("uri"),
        "WARC-Payload-Digest": concat(lit("sha1:"), digest),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(
            is_revisit,
            _record_id(col("original.id"), col("original.uri"), digest, date),
        ),
        "WARC-Refers-To-Target-URI": col("original.uri"),
        "WARC-Refers-To-Date": when(is_revisit, date),
        PAGE_ID_FIELD: _escape_uri(col("id").cast("string"), None),
        REFERS_TO_FIELD: _escape_uri(col("original.id").cast("string"), None),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(col("n_bytes")),
    }
    return concat_ws("", _format_header("WARC/1.1", fields), http_header, "payload")


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header as ``first_line``, the non-null fields and a terminating blank line."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws(_LINE_END, lit(first_line), *lines, lit(_LINE_END))


def _record_id(page_id: Column, uri: Column, digest: Column, date: str) -> Column:
    """Build a name-based UUID, so that a revisit can reference its response and task retries are deterministic."""
    name_hash = md5(concat_ws(" ", page_id.cast("string"), uri, digest, lit(date)))
    return regexp_replace(
        name_hash, r"(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _escape_uri(text: Column, default: str | None = "about:blank") -> Column:
    """Percent-encode whitespace that would corrupt a header line, and replace null with ``default``."""
    for character in " \t\r\n":
        text = replace(text, lit(character), lit(f"%{ord(character):02X}"))
    return coalesce(text, lit(default))
