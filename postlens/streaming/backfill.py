"""Replay historical rows through a streaming job to backfill its tables and state."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, least, lit, try_divide
from pyspark.sql.streaming import StreamingQuery

PERIODS = 3


def backfill(
    history: DataFrame,
    time_column: str,
    write_input: Callable[[DataFrame], object],
    start_query: Callable[[], StreamingQuery],
    n_periods: int = PERIODS,
) -> None:
    """Split ``history`` into ``n_periods`` equal intervals of ``time_column``, then write and process each in turn.

    The job stops after every interval and resumes from its checkpoint, as it would when run on a schedule.
    """
    epoch_seconds = col(time_column).cast("timestamp").cast("double")
    min_time, max_time = history.agg(F.min(epoch_seconds), F.max(epoch_seconds)).first()
    elapsed_fraction = try_divide(
        epoch_seconds - (min_time or 0.0), lit((max_time or 0.0) - (min_time or 0.0))
    )
    period = least(floor(elapsed_fraction * n_periods), lit(n_periods - 1))
    for period_index in range(n_periods):
        write_input(history.filter(period == period_index))
        start_query().awaitTermination()


def make_landing_writer(landing: str) -> Callable[[DataFrame], None]:
    """Return a ``write_input`` callback for ``backfill`` that appends rows to a landing folder as Parquet files."""
    return lambda df: df.write.parquet(landing, mode="append")
