"""Read WARC archives in parallel, verifying every record boundary.

A task that starts mid-file cannot distinguish a record's first line from the same bytes inside a payload, such as a
page about the WARC format. Each such line therefore starts a *fragment*, which is only a candidate record:

1. Tasks emit each fragment's offset and, if it parses as a header, the successor offset that the header implies.
2. Pointer jumping follows these offsets from the start of each file. Only reachable fragments start a record.
3. Multi-fragment records are reassembled. Single-fragment records, the vast majority, are never shuffled.

Files are read with Spark's text reader, so any storage is supported and large files are split. Gzip archives are
also supported, with one task per file and offsets into the uncompressed bytes.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    explode,
    expr,
    get,
    lag,
    least,
    lit,
    lower,
    make_valid_utf8,
    max_by,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    sequence,
    sort_array,
    struct,
    substring,
    substring_index,
    trim,
    when,
    xxhash64,
)

from postlens.errors import InvalidInputError
from postlens.llm.key_sets import KeySet
from postlens.storage import materialise, require_path, materialise_as_parquet

# A record's last byte plus the next record's magic bytes. Fragments start after this delimiter or at the file start.
RECORD_BOUNDARY = "\nWARC/1."
CELL_BYTES = 1 << 16

_BLANK_LINE = "\r\n\r\n"
_HEADER_PATTERN = r"\A(?:WARC/1\.)?[01]\r\n"


def read_records(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read the archives at ``path`` into one row per record, with its ``file``, ``header`` and ``block``.

    Also parses out ``record_type``, ``target_uri``, ``http_header`` and ``payload``. The payload is the block minus
    its HTTP header, if any. An empty folder or file yields no records, and duplicate records are preserved.

    If a truncated file or an incorrect length breaks the record chain, raises ``InvalidInputError`` with the file and
    offset. With ``strict=False``, returns the records before each break instead.
    """
    fragments = _read_fragments(spark, require_path(spark, path, "WARC archive"))
    assignments = materialise(_assign_to_records(_link_fragments(fragments)))
    unassigned = assignments.filter(col("owner").isNull())
    if strict and (first := unassigned.agg(F.min(struct("file", "start"))).first()[0]):
        raise InvalidInputError(
            f"The record chain of {first.file} breaks off near byte {first.start:,}."
        )

    # The second scan may use different input splits from the first, so match fragments by content hash.
    join_keys = ["file", "content"]
    fragment_bytes = fragments.select("file", "content", "bytes")
    partial_keys = KeySet(
        assignments.filter(~col("is_whole")).select(join_keys).distinct()
    )
    whole_records = partial_keys.drop(fragment_bytes).select("file", "bytes")
    record_parts = partial_keys.keep(assignments.filter(col("owner").isNotNull()))
    sorted_parts = sort_array(
        collect_list(struct("start", col("bytes").cast("string").alias("text")))
    )["text"]
    reassembled = (
        record_parts.join(
            partial_keys.keep(fragment_bytes).dropDuplicates(join_keys), join_keys
        )
        .groupBy("file", "owner")
        .agg(concat_ws(RECORD_BOUNDARY, sorted_parts).cast("binary").alias("bytes"))
    )
    return _parse_records(whole_records.unionByName(reassembled.drop("owner")))


def header_field(header: Column | str, name: str) -> Column:
    """Extract the first value of field ``name`` (case-insensitive) from a WARC or HTTP header, or null if absent."""
    return get(
        regexp_extract_all(header, lit(rf"(?i)\r\n\Q{name}\E:[ \t]*([^\r\n]*)"), 1), 0
    )


def _read_fragments(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per fragment, with its ``file``, input ``split``, ``content`` hash and raw ``bytes``."""
    data = col("value").cast("binary")
    return spark.read.text(path, lineSep=RECORD_BOUNDARY).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        struct(xxhash64(data).alias("hash"), crc32(data).alias("check")).alias(
            "content"
        ),
        data.alias("bytes"),
    )


def _link_fragments(fragments: DataFrame) -> DataFrame:
    """Compute each fragment's offsets: its ``start``, the ``next`` fragment, and the ``successor`` its header implies.

    The last fragment of a file keeps the line feed that is otherwise part of the delimiter, so its ``next`` is where
    another record would start. For a valid final record, ``successor`` equals that offset.
    """
    header_size = _header_size(col("bytes"))
    headers = fragments.select(
        "file",
        "split",
        "content",
        monotonically_increasing_id().alias("order"),
        (octet_length("bytes") + len(RECORD_BOUNDARY)).cast("bigint").alias("size"),
        substring("bytes", lit(1), header_size).cast("string").alias("header"),
    )
    block_size = regexp_substr(
        header_field("header", "Content-Length"), lit(r"\A[0-9]{1,18}(?= *\z)")
    )
    record_size = (
        octet_length("header")
        + block_size.cast("bigint")
        + 2 * len(_BLANK_LINE)
        + len(RECORD_BOUNDARY)
        - 1
    )
    sizes = materialise(
        headers.withColumn(
            "claim", when(col("header").rlike(_HEADER_PATTERN), record_size)
        ).drop("header")
    )

    split_sizes = sizes.groupBy("file", "split").agg(F.sum("size").alias("size"))
    file_window = Window.partitionBy("file")
    split_offsets = split_sizes.select(
        "file",
        "split",
        (F.sum("size").over(file_window.orderBy("split")) - col("size")).alias("base"),
        F.sum("size").over(file_window).alias("total"),
    )
    end = col("base") + F.sum("size").over(
        Window.partitionBy("file", "split").orderBy("order")
    )
    offsets = sizes.join(split_offsets, ["file", "split"]).withColumn("end", end)
    start = col("end") - col("size")
    successor = start + col("claim")
    last_end = col("total") - 1
    return materialise(
        offsets.select(
            "file",
            "split",
            "content",
            start.alias("start"),
            least("end", last_end).alias("next"),
            when(successor <= last_end, successor).alias("successor"),
        )
    )


def _assign_to_records(candidates: DataFrame) -> DataFrame:
    """Assign each fragment an ``owner`` (its record's start offset) and flag complete records with ``is_whole``.

    Within a split, fragments that each point to the next form a run, which is reachable if its first fragment is. A
    pointer that skips fragments ends a run and starts another at its target. Only runs need pointer jumping.
    """
    links_to_next = col("successor").eqNullSafe(col("next"))
    targets = candidates.filter(~links_to_next & col("successor").isNotNull())
    targets = targets.select(
        "file", col("successor").alias("start"), lit(True).alias("is_landing")
    ).distinct()
    split_window = Window.partitionBy("file", "split").orderBy("start")
    flagged = candidates.join(targets, ["file", "start"], "left").withColumn(
        "opens_run",
        col("is_landing").isNotNull()
        | ~lag(links_to_next, default=False).over(split_window),
    )
    with_runs = materialise(
        flagged.withColumn(
            "run", F.max(when(col("opens_run"), col("start"))).over(split_window)
        )
    )
    runs = with_runs.groupBy("file", "run").agg(
        max_by("successor", "start").alias("target")
    )

    reachable = with_runs.join(_find_reachable_runs(runs), ["file", "run"], "left_semi")
    # A multi-fragment record is valid only if it ends on a fragment boundary.
    fragment_ends = candidates.select("file", col("next").alias("successor"))
    multi_fragment_records = reachable.filter(~links_to_next).join(
        fragment_ends, ["file", "successor"]
    )
    bucket = expr(f"start div {CELL_BYTES}")
    last_bucket = expr(f"successor div {CELL_BYTES}")
    record_ranges = multi_fragment_records.select(
        "file",
        col("start").alias("owner"),
        "successor",
        explode(sequence(bucket, last_bucket)).alias("cell"),
    )
    record_parts = candidates.select("file", "start", bucket.alias("cell")).join(
        record_ranges, ["file", "cell"]
    )
    record_parts = record_parts.filter(
        (col("owner") <= col("start")) & (col("start") < col("successor"))
    )
    whole_records = reachable.filter(links_to_next).select(
        "file", "start", col("start").alias("owner")
    )
    owners = whole_records.unionByName(record_parts.drop("cell", "successor"))
    assignments = candidates.join(owners, ["file", "start"], "left")
    is_whole = links_to_next & col("owner").eqNullSafe(col("start"))
    return assignments.select(
        "file", "content", "start", "owner", is_whole.alias("is_whole")
    )


def _find_reachable_runs(runs: DataFrame) -> DataFrame:
    """Find the runs reachable from the start of each file using pointer jumping.

    After k iterations, every pointer leads 2^k runs ahead and the first 2^k runs of each chain are known. Each
    iteration is checkpointed.
    """
    pointers = materialise(runs)
    reachable = pointers.filter(col("run") == 0).select("file", "run")
    while True:
        frontier = materialise(
            pointers.join(reachable, ["file", "run"]).select(
                "file", col("target").alias("run")
            )
        )
        if frontier.isEmpty():
            return reachable
        reachable = reachable.unionByName(frontier)
        two_hop_pointers = pointers.join(
            pointers.toDF("file", "target", "beyond"), ["file", "target"]
        )
        pointers = materialise_as_parquet(
            two_hop_pointers.selectExpr("file", "run", "beyond AS target"), "pointers"
        )


def _parse_records(records: DataFrame) -> DataFrame:
    """Parse the ``bytes`` of complete records into header, block and payload columns."""
    with_header_size = records.withColumn("header_size", _header_size(col("bytes")))
    header = make_valid_utf8(substring("bytes", lit(1), "header_size").cast("string"))
    with_header = with_header_size.withColumn(
        "header", regexp_replace(header, r"\A(?:WARC/1\.)?", "WARC/1.")
    )
    block_size = trim(header_field("header", "Content-Length")).cast("int")
    block = substring("bytes", col("header_size") + len(_BLANK_LINE) + 1, block_size)
    is_http = lower(header_field("header", "Content-Type")).startswith(
        "application/http"
    )
    blocks = with_header.withColumn("block", block).withColumn(
        "http_size", when(is_http, _header_size(col("block")))
    )
    payload_start = coalesce(col("http_size") + len(_BLANK_LINE), lit(0)) + 1
    return blocks.select(
        "file",
        header_field("header", "WARC-Type").alias("record_type"),
        header_field("header", "WARC-Target-URI").alias("target_uri"),
        "header",
        "block",
        make_valid_utf8(substring("block", lit(1), "http_size").cast("string")).alias(
            "http_header"
        ),
        substring("block", payload_start, octet_length("block")).alias("payload"),
    )


def _header_size(data: Column) -> Column:
    """Return the number of bytes before the first blank line.

    The blank line's last byte is not matched, as the delimiter consumes it when a block starts with the magic bytes.
    """
    return octet_length(substring_index(data.cast("string"), _BLANK_LINE[:-1], 1))
