"""Shared storage helpers for checkpoints, scratch folders, output tables and small JSON files."""

import json
import os
import tempfile
import uuid
from dataclasses import dataclass
from typing import Any
from urllib.parse import quote, unquote, urlsplit

from pyarrow.fs import FileSystem, HadoopFileSystem
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from postlens.errors import MissingInputError

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_HADOOP_CONF_PREFIX = "spark.hadoop."


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``, which all executors can access.

    The setting is optional only in local mode, where it defaults to a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir and sc.master.partition("[")[0] != "local":
            raise MissingInputError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="postlens-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialise_as_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Materialise ``df`` as Parquet, for wide or large tables that benefit from column pruning or predicate pushdown.

    Iterative joins need this too. A checkpoint retains Spark's size estimate, which every join multiplies,
    until planning takes longer than execution.
    """
    return write_table(df, new_scratch_path(df.sparkSession, prefix), "rows")


def collect_and_clean_shuffles(rdd: RDD) -> list:
    """Collect a small RDD and clean up its shuffle dependencies, back to the nearest cached ancestor.

    Shuffle files would otherwise accumulate until garbage collection runs on the driver.
    """
    try:
        return rdd.collect()
    finally:
        rdd.cleanShuffleDependencies(blocking=True)


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the Parquet table ``name`` in ``folder`` with ``df`` and read it back."""
    path = f"{folder}/{name}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, description: str) -> str:
    """Return ``path`` if it exists, otherwise raise ``MissingInputError`` with ``description`` in the message."""
    if not exists(spark, path):
        raise MissingInputError(f"No {description} at {path}.")
    return path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path that includes its scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder ``path`` if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def write_json(spark: SparkSession, document: Any, folder: str, name: str) -> str:
    """Write ``document`` as the single JSON file ``name`` in ``folder`` and return the JSON string."""
    text = json.dumps(document, indent=2, allow_nan=False)
    file_system, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{name}")
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    return text


def read_json(spark: SparkSession, folder: str, name: str) -> Any:
    """Parse the JSON file ``name`` in ``folder``. Return None if it is missing or an interrupted job left it empty."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{name}")
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()) or b"null")
    finally:
        stream.close()


@dataclass(frozen=True)
class TaskFolder:
    """A serialisable folder reference for Python tasks, which cannot call their executor's Hadoop client."""

    uri: str
    hadoop_settings: dict[str, str]

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "TaskFolder":
        """Create a reference to ``path`` with the session's ``spark.hadoop`` settings, which may hold credentials."""
        spark_conf = spark.sparkContext.getConf().getAll()
        hadoop_conf = {
            key.removeprefix(_HADOOP_CONF_PREFIX): value
            for key, value in spark_conf
            if key.startswith(_HADOOP_CONF_PREFIX)
        }
        return cls(quote(qualify_path(spark, path), safe=":/@"), hadoop_conf)

    def open(self) -> tuple[FileSystem, str]:
        """Return the Arrow file system and the folder's path within it.

        If Hadoop is installed, Arrow uses its client library and can access the same storage as Spark. Otherwise it
        uses its own connectors for local files, S3, Google Cloud Storage and Azure.
        """
        scheme, authority, path, *_ = urlsplit(self.uri)
        if scheme != "file" and "HADOOP_HOME" in os.environ:
            hadoop_conf = {
                **self.hadoop_settings,
                "fs.defaultFS": f"{scheme}://{authority}",
            }
            return HadoopFileSystem("default", 0, extra_conf=hadoop_conf), unquote(path)
        return FileSystem.from_uri(self.uri.replace("s3a://", "s3://", 1))


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return Hadoop's ``FileSystem`` and ``Path`` objects, which support every scheme that Spark can read."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
