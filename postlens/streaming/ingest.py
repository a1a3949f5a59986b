"""Ingest export files as they land and append their posts to one unified table.

File discovery is separate from reading. New files are registered in the ``arrivals`` manifest table, which the stream
reads. A batch therefore opens only its own files, and no file is missed because of its name or because it is empty.
"""

import math
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from postlens.operators.adapters import union_exports
from postlens.sources.csv_exports import select_skipped_files, stage_exports
from postlens.sources.folders import LISTING_SCHEMA, list_files, read_files
from postlens.storage import exists, materialise
from postlens.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_landing_stream,
    start,
)
from postlens.streaming.tables import read_appended, write_batch


def start_file_ingest(
    spark: SparkSession,
    export_root: str,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    identify: Callable[[DataFrame], DataFrame] = lambda listing: listing,
) -> StreamingQuery:
    """Append the posts of each valid file under ``export_root`` exactly once, and record why others were skipped.

    The folder is scanned at startup and, if the stream keeps running, whenever it is idle.
    ``identify`` may add columns, such as an id, to the file listing; each post inherits them from its source file.
    """
    arrivals = f"{output}/arrivals"

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        listing = batch_df.filter(col("path").isNotNull())
        if batch_id and listing.isEmpty():
            register_new_files(spark, export_root, arrivals, pace.max_files_per_batch)
            return
        files = read_files(identify(listing), export_root)
        staged = stage_exports(files, folder=f"{output}/staging")
        lineage_columns = [
            name
            for name in files.columns
            if name not in ("source_name", "file_bytes", "fault")
        ]
        write_batch(
            union_exports(staged.records, lineage_columns), f"{output}/posts", batch_id
        )
        write_batch(
            select_skipped_files(staged.report), f"{output}/skipped_files", batch_id
        )

    register_new_files(spark, export_root, arrivals, pace.max_files_per_batch)
    stream = read_landing_stream(
        spark, arrivals, LISTING_SCHEMA, replace(pace, max_files_per_batch=1)
    )
    if pace.interval:
        # Empty heartbeat rows from the rate source trigger a batch even when no files are pending.
        stream = stream.unionByName(
            spark.readStream.format("rate").load().select(), allowMissingColumns=True
        )
    return start(stream, ingest_batch, output, pace)


def register_new_files(
    spark: SparkSession, export_root: str, arrivals: str, files_per_part: int
) -> None:
    """Append unregistered files to the ``arrivals`` table, writing one Parquet part file per micro-batch."""
    listing = list_files(spark, export_root)
    is_first_run = not exists(spark, arrivals)
    if not is_first_run:
        listing = listing.join(
            spark.read.schema(LISTING_SCHEMA).parquet(arrivals), "path", "left_anti"
        )
    new_files = materialise(listing)
    # The first run writes a part file even if it is empty, so that an initial batch creates the output tables.
    if n_parts := max(math.ceil(new_files.count() / files_per_part), int(is_first_run)):
        new_files.repartition(n_parts).write.option(
            "maxRecordsPerFile", files_per_part
        ).parquet(arrivals, mode="append")


def read_ingested_posts(spark: SparkSession, output: str) -> DataFrame:
    """Read all posts ingested so far, without trimming or labelling them."""
    return read_appended(spark, f"{output}/posts")


def read_skipped_files(spark: SparkSession, output: str) -> DataFrame:
    """Read the list of files that produced no posts, with the reason for each."""
    return read_appended(spark, f"{output}/skipped_files")
