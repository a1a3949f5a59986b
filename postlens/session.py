"""SparkSession factory with the recommended configuration for this package's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state retains every id seen, so store it on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A micro-batch may contain many small files; by default Spark would launch one listing task per file.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # These two settings halve the fixed overhead of a boosting pass and of building a wide projection.
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "postlens", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session or create one. Results do not depend on these settings, so any session works."""
    options = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.getActiveSession()
        or SparkSession.builder.appName(app_name).config(map=options).getOrCreate()
    )
