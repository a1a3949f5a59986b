"""Read export folders into a table of files. The root contains one folder per source.

Spark's built-in file sources skip empty files and names starting with "_" or ".", and fail on names with a colon.
Every export must be read or reported regardless of its name, so tasks list and read the folders through Arrow.
All files use the same code path, regardless of size.
"""

import math
import re
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, split, try_element_at

from postlens.sources.csv_exports import OVERSIZED_RECORD, UNREADABLE, is_export_file
from postlens.sources.csv_grammar import line_pattern, lines_pattern
from postlens.sources.layouts import LAYOUTS, SOURCES, Layout
from postlens.storage import TaskFolder, materialise, require_path

PIECE_BYTES = 2 * 2**20
TASK_BYTES = 128 * 2**20
FILES_PER_TASK = 1_000
# A record must fit in a task's memory. A file with a record over this limit is reported as "oversized_record".
MAX_RECORD_BYTES = 256 * 2**20

LISTING_SCHEMA = "source_name string, file_name string, path string, size bigint"

_ENTRY_SCHEMA = pa.schema({"path": pa.string(), "size": pa.int64()})


def scan_files(
    spark: SparkSession, root: str, sources: Sequence[str] = SOURCES
) -> DataFrame:
    """List all files in the folders of ``sources`` and read them with ``read_files``."""
    return read_files(list_files(spark, root, sources), root)


def list_files(
    spark: SparkSession, root: str, sources: Sequence[str] | None = None
) -> DataFrame:
    """List all files under ``root``, or in the folders of ``sources``, with their root-relative ``path`` and ``size``.

    ``file_name`` is relative to the source folder. Files directly in the root have a null ``source_name``.
    A single task lists the root, then its subfolders are listed in parallel across the cluster.
    """
    folder = TaskFolder.at(spark, require_path(spark, root, "export folder"))
    root_entry = spark.range(1, numPartitions=1).selectExpr(
        "'' AS path", "bigint(NULL) AS size"
    )
    top_entries = root_entry.mapInArrow(
        partial(_expand_directories, folder, False), root_entry.schema
    )
    if sources is not None:
        top_entries = top_entries.filter(col("path").isin(*sources))
    entries = top_entries.repartition(len(SOURCES)).mapInArrow(
        partial(_expand_directories, folder, True), root_entry.schema
    )
    source, name = (
        try_element_at(split("path", "/", 2), lit(index)) for index in (-2, -1)
    )
    return entries.filter(col("size").isNotNull()).select(
        source.alias("source_name"), name.alias("file_name"), "*"
    )


def read_files(listing: DataFrame, root: str) -> DataFrame:
    """Read the listed files, replacing ``path`` and ``size`` with ``file_bytes`` and ``fault`` (null unless a read fails).

    Each file is split into chunks of about ``PIECE_BYTES``, one per row, each with the header and complete records.
    Files excluded by name are not opened and have empty ``file_bytes``.
    """
    spark = listing.sparkSession
    listing = materialise(listing)
    n_files, n_bytes, max_file_size = (
        listing.agg(count("*"), F.sum("size"), F.max("size")).na.fill(0).first()
    )
    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(n_bytes / TASK_BYTES + n_files / FILES_PER_TASK),
    )
    output_template = listing.drop("path", "size").withColumns(
        {"file_bytes": lit(b""), "fault": lit(None).cast("string")}
    )
    repartitioned = listing.withColumn("is_wanted", is_export_file()).repartition(
        n_tasks, "path"
    )
    chunks = repartitioned.mapInArrow(
        partial(_read, TaskFolder.at(spark, root)), output_template.schema
    )
    # Parsing costs far more than reading, so repartition the chunks to avoid skew when a file exceeds TASK_BYTES.
    return chunks.repartition(n_tasks) if max_file_size > TASK_BYTES else chunks


def _expand_directories(
    folder: TaskFolder, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each directory (an entry with a null size) with its contents."""
    file_system, root = folder.open()
    for batch in batches:
        yield batch.filter(batch["size"].is_valid())
        for path in batch["path"].filter(batch["size"].is_null()).to_pylist():
            entries = file_system.get_file_info(
                FileSelector(f"{root}/{path}".rstrip("/"), True, recursive)
            )
            paths = [info.path.removeprefix(f"{root}/") for info in entries]
            sizes = [
                None if info.type == FileType.Directory else info.size or 0
                for info in entries
            ]
            yield pa.record_batch([paths, sizes], _ENTRY_SCHEMA).cast(batch.schema)


def _read(
    folder: TaskFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = folder.open()

    def read_chunks(file: dict) -> Iterator[tuple[bytes, str | None]]:
        if not file["is_wanted"]:
            yield b"", None
            return
        # Errors not caught here may be transient, so let them fail the task for Spark to retry.
        try:
            stream = file_system.open_input_stream(
                f"{root}/{file['path']}", compression=None
            )
        except (FileNotFoundError, PermissionError):
            yield b"", UNREADABLE
            return
        with stream:
            yield from _iter_chunks(stream, LAYOUTS[file["source_name"]])

    for batch in batches:
        file_keys = batch.drop_columns(["path", "size", "is_wanted"])
        for index, file in enumerate(batch.to_pylist()):
            for content, read_error in read_chunks(file):
                chunk = file_keys[index : index + 1].append_column(
                    "file_bytes", pa.array([content])
                )
                yield chunk.append_column("fault", pa.array([read_error], pa.string()))


def _iter_chunks(
    stream: pa.NativeFile, layout: Layout
) -> Iterator[tuple[bytes, str | None]]:
    """Stream a file in chunks, splitting at line terminators outside quotes. Validation is left to the parser."""
    byte_order_mark = r"(?:\xef\xbb\xbf)?+" if layout.encoding == "UTF-8" else ""
    header_regex = re.compile(
        rf"{byte_order_mark}[\r\n]*+{line_pattern(layout)}[\r\n]".encode()
    )
    complete_lines_regex = re.compile(lines_pattern(layout, "").encode())
    header, buffer = b"", stream.read(PIECE_BYTES)
    while next_block := stream.read(PIECE_BYTES):
        if not header and (header_match := header_regex.match(buffer)):
            header = header_match[0]
            buffer = buffer[header_match.end() :]
        if header and (end := complete_lines_regex.match(buffer).end()):
            yield header + buffer[:end], None
            buffer = buffer[end:]
        if len(buffer) > MAX_RECORD_BYTES:
            yield b"", OVERSIZED_RECORD
            return
        # Grow the buffer geometrically so that a long record is not rescanned once per block.
        buffer += next_block + stream.read(len(buffer))
    yield header + buffer, None
