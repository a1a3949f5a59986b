"""Read a landing folder as a stream and process its micro-batches with ``foreachBatch``."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from postlens.storage import require_path

# By default, the file source ignores files more than a week older than the newest one it has seen.
MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class TriggerConfig:
    """Batch size and trigger settings. Without an ``interval``, the query stops after processing all available data."""

    max_files_per_batch: int = 10_000
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


def read_landing_stream(
    spark: SparkSession, landing: str, schema: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Read the Parquet files in ``landing`` as a streaming DataFrame."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=trigger_config.max_files_per_batch, maxFileAge=MAX_FILE_AGE
    )
    return reader.schema(schema).parquet(require_path(spark, landing, "landing folder"))


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    trigger_config: TriggerConfig,
) -> StreamingQuery:
    """Call ``process_batch`` with each batch's new or updated rows and its id. A restart may replay a batch."""
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", f"{output}/checkpoint").start()
