"""Restore export files from an archive table (one row per file) into source folders."""

from collections.abc import Iterator
from functools import partial
from posixpath import dirname
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    regexp_extract,
    right,
    url_encode,
    when,
)

from postlens.frames import require_columns
from postlens.sources.layouts import SOURCES
from postlens.storage import TaskFolder, make_folder

MAX_NAME_SUFFIX_LENGTH = 100


def unpack_archive(archive: DataFrame, root: str) -> int:
    """Write the files of the five sources under ``root`` from the executors and return the file count.

    Files are stored by id: file 7 named "old/a b.csv" becomes "nested/7~old%2Fa+b.csv". Only the parts of the name that
    determine whether the file is read are always preserved: its suffix and whether it was in a subfolder. This prevents
    overlong names and path traversal. Writes are atomic and idempotent, so task retries are safe.
    """
    require_columns(
        archive, ["file_id", "source_name", "file_name", "file_bytes"], "export archive"
    )
    spark = archive.sparkSession
    make_folder(spark, root)
    subfolder = when(col("file_name").contains("/"), "nested/").otherwise("")
    name_suffix = right(url_encode("file_name"), lit(MAX_NAME_SUFFIX_LENGTH))
    files = archive.filter(col("source_name").isin(*SOURCES)).select(
        format_string(
            "%s/%s%d~%s", "source_name", subfolder, "file_id", name_suffix
        ).alias("path"),
        "file_bytes",
    )
    return files.mapInArrow(
        partial(_write_files, TaskFolder.at(spark, root)), "path string"
    ).count()


def with_archived_names(listing: DataFrame, archive: DataFrame) -> DataFrame:
    """Restore the ``file_id`` and original ``file_name`` in a listing of unpacked files."""
    file_id = regexp_extract("file_name", r"(-?\d+)~", 1).try_cast("bigint")
    joined = (
        listing.withColumn("file_id", file_id)
        .drop("file_name")
        .join(archive["file_id", "file_name"], "file_id")
    )
    return joined.select("file_id", *listing.columns)


def _write_files(
    folder: TaskFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = folder.open()
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["file_bytes"]):
            temp_path = f"{root}/{uuid4().hex}.part"
            file_system.create_dir(dirname(f"{root}/{path}"))
            with file_system.open_output_stream(temp_path) as stream:
                stream.write(content.as_buffer())
            file_system.move(temp_path, f"{root}/{path}")
        yield batch.select(["path"])
