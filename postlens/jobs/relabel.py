"""Incrementally update a labelled table as new exports arrive.

New posts shift a platform's outlier cap and median. This also changes the labels of existing posts, but only those
with a score between a threshold's old and new values. The table is therefore partitioned by load, platform and
score band, so a merge writes the new load and overwrites only the bands affected by a threshold change.

Directory layout:

- ``loads/``: each load's posts with positive engagement. Rewrites always read from here, so they are idempotent.
- ``versions/``: the score histogram and thresholds after each merge, saved to avoid rescanning earlier loads,
  plus start and completion markers containing the load name.
- ``posts/``: the labelled posts. Outliers are kept with a null label, since a higher cap may include them later.
"""

import math
import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, when

from postlens.errors import InvalidInputError, MissingInputError
from postlens.operators.adapters import union_exports
from postlens.operators.labelling import (
    engagement_class,
    fit_thresholds,
    with_thresholds,
)
from postlens.operators.ranks import value_counts
from postlens.schema import (
    KEY_COLUMN,
    LABEL_COLUMN,
    LABELLED_POST_COLUMN_TYPES,
    POST_COLUMN_TYPES,
    SCORE_COLUMN,
)
from postlens.storage import make_folder, read_json, write_json, write_table

_STARTED, _DONE = "started.json", "done.json"
_PARTITIONS = ("load_no", "platform", "score_band")
_LOAD_TYPES = {
    "source_name": "string",
    KEY_COLUMN: "bigint",
    **POST_COLUMN_TYPES,
    SCORE_COLUMN: "bigint",
    "load_no": "int",
}


class LabelledTable:
    """An incrementally loaded table of labelled posts in ``folder``. Concurrent merges are not supported."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder

    def merge(self, load_name: str, exports: Mapping[str, DataFrame]) -> None:
        """Merge one load of export tables, producing the same result as a full rebuild.

        Merging a completed load again is a no-op. An interrupted merge must be retried before any other can run.
        """
        merged_loads, pending_load = self._history()
        if load_name in merged_loads:
            return
        if pending_load not in (None, load_name):
            raise InvalidInputError(
                f"The merge of load '{pending_load}' was stopped; run it again first."
            )
        load_no = len(merged_loads)
        write_json(self._spark, load_name, self._version_folder(load_no), _STARTED)
        engaged_df = (
            union_exports(exports, [KEY_COLUMN])
            .filter(col(SCORE_COLUMN) > 0)
            .sortWithinPartitions("platform", SCORE_COLUMN)
        )
        thresholds_df = self._refit(
            write_table(engaged_df, f"{self._folder}/loads", f"load_no={load_no}"),
            load_no,
        )
        needs_rewrite = reduce(
            operator.or_, self._moved_bands(load_no), col("load_no") == load_no
        )
        self._rewrite(
            self._read("loads", _LOAD_TYPES).filter(needs_rewrite), thresholds_df
        )
        write_json(self._spark, load_name, self._version_folder(load_no), _DONE)

    def posts(self) -> DataFrame:
        """Return the labelled posts from all merged loads."""
        return (
            self._rows()
            .filter(col(LABEL_COLUMN).isNotNull())
            .select("source_name", KEY_COLUMN, *LABELLED_POST_COLUMN_TYPES)
        )

    def last_changes(self) -> DataFrame:
        """Return the old class, new class and merge action for each post labelled before or after the last merge."""
        posts_df = self._rows().withColumnRenamed(LABEL_COLUMN, "new_class")
        load_no = len(self._history()[0]) - 1
        changes_df = posts_df.filter(col("load_no") == load_no).withColumn(
            "old_class", lit(None).cast("int")
        )
        if load_no:
            existing_df = with_thresholds(
                posts_df.filter(col("load_no") < load_no),
                self._version(load_no - 1, "thresholds"),
            )
            changes_df = changes_df.unionByName(
                existing_df.select(
                    *posts_df.columns, engagement_class().alias("old_class")
                )
            )
        old_class = col("old_class")
        new_class = col("new_class")
        action = (
            when(old_class.isNull(), "inserted")
            .when(new_class.isNull(), "deleted")
            .when(old_class != new_class, "updated")
        )
        return changes_df.filter(old_class.isNotNull() | new_class.isNotNull()).select(
            "source_name",
            KEY_COLUMN,
            "platform",
            SCORE_COLUMN,
            old_class,
            new_class,
            action.otherwise("unchanged").alias("merge_action"),
        )

    def _refit(self, load_df: DataFrame, load_no: int) -> DataFrame:
        counts_df = load_df.select("platform", SCORE_COLUMN, lit(1).alias("n"))
        if load_no:
            counts_df = counts_df.unionByName(self._version(load_no - 1, "histogram"))
        version_dir = self._version_folder(load_no)
        histogram_df = write_table(
            value_counts(counts_df, ["platform"], SCORE_COLUMN, col("n")),
            version_dir,
            "histogram",
        )
        return write_table(fit_thresholds(histogram_df), version_dir, "thresholds")

    def _moved_bands(self, load_no: int) -> list[Column]:
        """Return one predicate per changed integer threshold, matching all posts in the affected score bands."""
        if not load_no:
            return []
        old_bounds, new_bounds = (
            self._boundaries(version) for version in (load_no - 1, load_no)
        )
        score_ranges = [
            (platform, *sorted(pair))
            for platform in old_bounds
            for pair in zip(old_bounds[platform], new_bounds[platform])
        ]
        return [
            (col("platform") == name) & _band_range_filter(low, high)
            for name, low, high in score_ranges
            if low < high
        ]

    def _boundaries(self, version: int) -> dict[str, tuple[int, int]]:
        """Return the minimum HIGH score and maximum non-outlier score for each platform the adapters produce."""
        rows = self._version(version, "thresholds").collect()
        return {
            row.platform: (math.ceil(row.median_score), math.floor(row.score_cap))
            for row in rows
        }

    def _rewrite(self, posts_df: DataFrame, thresholds_df: DataFrame) -> None:
        """Label ``posts_df`` and overwrite only the partitions its rows belong to."""
        labelled_df = with_thresholds(posts_df, thresholds_df).select(
            *posts_df.columns, engagement_class().alias(LABEL_COLUMN), _score_band()
        )
        make_folder(self._spark, f"{self._folder}/posts")
        writer = labelled_df.hint("rebalance", *_PARTITIONS).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(
            f"{self._folder}/posts", mode="overwrite", partitionBy=list(_PARTITIONS)
        )

    def _rows(self) -> DataFrame:
        merged_loads, pending_load = self._history()
        if pending_load is not None or not merged_loads:
            raise MissingInputError(
                f"The table in {self._folder} has no load yet, or its last merge is unfinished."
            )
        return self._read(
            "posts", {**_LOAD_TYPES, LABEL_COLUMN: "int", "score_band": "int"}
        )

    def _read(self, table_name: str, column_types: Mapping[str, str]) -> DataFrame:
        schema = ", ".join(
            f"{column} {dtype}" for column, dtype in column_types.items()
        )
        return self._spark.read.schema(schema).parquet(f"{self._folder}/{table_name}")

    def _version(self, load_no: int, table_name: str) -> DataFrame:
        return self._spark.read.parquet(f"{self._version_folder(load_no)}/{table_name}")

    def _version_folder(self, load_no: int) -> str:
        return f"{self._folder}/versions/{load_no}"

    def _history(self) -> tuple[list[str], str | None]:
        """Return the merged load names and the name of the load with an incomplete merge, if any."""
        merged_loads = []
        while (
            load_name := read_json(
                self._spark, self._version_folder(len(merged_loads)), _DONE
            )
        ) is not None:
            merged_loads.append(load_name)
        return merged_loads, read_json(
            self._spark, self._version_folder(len(merged_loads)), _STARTED
        )


def _score_band() -> Column:
    """Bin scores into power-of-two bands by bit length."""
    return length(F.bin(SCORE_COLUMN)).alias("score_band")


def _band_range_filter(low: int, high: int) -> Column:
    """Match all bands spanning scores ``low`` to ``high``, using a score range for Parquet predicate pushdown."""
    return col(SCORE_COLUMN).between(
        2 ** (low.bit_length() - 1), 2 ** high.bit_length() - 1
    )
