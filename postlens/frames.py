"""DataFrame utilities for input validation, bounded collection, parallelism and reshaping."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, from_json, get, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postlens.errors import InvalidInputError, TooLargeError
from postlens.schema import KEY_COLUMN

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 8


def require_columns(df: DataFrame, columns: Iterable[str], description: str) -> None:
    """Raise ``InvalidInputError`` listing any ``columns`` missing from ``df``."""
    missing_columns = [name for name in columns if name not in df.columns]
    if missing_columns:
        raise InvalidInputError(
            f"The {description} lacks required columns: {', '.join(missing_columns)}."
        )


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect ``df`` to the driver as an Arrow table, raising ``TooLargeError`` if it exceeds ``max_rows``."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise TooLargeError(f"There are more than {max_rows:,} {description}.")
    return table


def create_small_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid the Python worker tasks a list would need."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def spread(df: DataFrame, key: str = KEY_COLUMN) -> DataFrame:
    """Repartition by ``key`` so that expensive per-row work uses all cores.

    A DataFrame with at least ``defaultParallelism`` partitions is returned unchanged to avoid shuffling large tables.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def repartition_by_similarity(
    df: DataFrame, columns: Sequence[str], key: str = KEY_COLUMN
) -> DataFrame:
    """Range-partition across all cores and sort by ``columns`` so similar rows can share expensive computation.

    ``key`` is the tiebreaker, which prevents partition skew when many rows have the same values.
    """
    n_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions()
    )
    return df.repartitionByRange(n_partitions, *columns, key).sortWithinPartitions(
        *columns
    )


def constant(value: object, dtype: str) -> Column:
    """Encode a list or mapping as a single literal. Passing it to ``F.lit`` would make one JVM call per element."""
    return from_json(lit(json.dumps(value)), dtype)


def text_at(texts: Sequence[str], index: Column) -> Column:
    """Return the string at the zero-based ``index``, or null if it is out of bounds."""
    return get(constant(list(texts), "array<string>"), index)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in ``select``, ``agg`` or ``struct``."""
    return [column.alias(name) for name, column in columns.items()]


def stack_rows(rows: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator expression that explodes each input row into one row per name-to-column mapping."""
    return inline(array(*(struct(*alias_columns(row)) for row in rows)))


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Map ``func`` over ``items`` in a thread pool to run Spark jobs concurrently, preserving input order."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
