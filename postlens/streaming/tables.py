"""Parquet sink tables with exactly-once streaming writes.

Each batch overwrites its own partition, so replaying a batch is idempotent. An upsert writes only the changed
rows, and readers select the latest row per key (merge-on-read). A full snapshot is written periodically, so
readers need only that snapshot and the batches after it, however long the stream has been running.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct

from postlens.sources.tables import read_parquet
from postlens.storage import read_json, write_json

BATCHES_PER_SNAPSHOT = 100

_PROGRESS_FILE = "_progress.json"


def write_batch(rows: DataFrame, table: str, batch_id: int) -> None:
    """Overwrite the partition for ``batch_id`` with ``rows``."""
    rows.write.parquet(_partition_path(table, batch_id), mode="overwrite")


def read_batch(spark: SparkSession, table: str, batch_id: int) -> DataFrame:
    """Read the rows written by one batch."""
    return _read(spark, _partition_path(table, batch_id))


def read_appended(spark: SparkSession, table: str) -> DataFrame:
    """Read the rows written by all batches."""
    return _read(spark, table).drop("batch_id")


def upsert_batch(
    table: str, keys: Sequence[str], rows: DataFrame, batch_id: int
) -> None:
    """Write a batch's changed rows, and a snapshot if one is due."""
    spark = rows.sparkSession
    write_batch(rows, table, batch_id)
    if (batch_id + 1) % BATCHES_PER_SNAPSHOT == 0:
        write_batch(
            _read_as_of_batch(spark, table, keys, batch_id),
            f"{table}_snapshots",
            batch_id,
        )
    write_json(spark, batch_id, table, _PROGRESS_FILE)


def read_upserted(spark: SparkSession, table: str, keys: Sequence[str]) -> DataFrame:
    """Read the latest row per key, falling back to a full scan while the progress file is being rewritten."""
    last_batch_id = read_json(spark, table, _PROGRESS_FILE)
    return (
        _get_latest_records(_read(spark, table), keys)
        if last_batch_id is None
        else _read_as_of_batch(spark, table, keys, last_batch_id)
    )


def _read_as_of_batch(
    spark: SparkSession, table: str, keys: Sequence[str], batch_id: int
) -> DataFrame:
    first_batch_id = batch_id - batch_id % BATCHES_PER_SNAPSHOT
    rows = spark.read.option("basePath", table).parquet(
        *(_partition_path(table, i) for i in range(first_batch_id, batch_id + 1))
    )
    if first_batch_id:
        snapshot = read_batch(spark, f"{table}_snapshots", first_batch_id - 1)
        rows = rows.unionByName(
            snapshot.withColumn("batch_id", lit(first_batch_id - 1))
        )
    return _get_latest_records(rows, keys)


def _get_latest_records(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    value_columns = [name for name in rows.columns if name not in (*keys, "batch_id")]
    return (
        rows.groupBy(*keys)
        .agg(max_by(struct(*value_columns), "batch_id").alias("newest"))
        .select(*keys, "newest.*")
    )


def _partition_path(table: str, batch_id: int) -> str:
    return f"{table}/batch_id={batch_id}"


def _read(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, "table written by a stream")
