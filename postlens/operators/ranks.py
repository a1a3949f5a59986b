"""Running totals and exact quantiles for groups of any size.

A window partitioned by platform or model would send most of the table to a single task. To avoid that skew,
rows are split into range partitions of similar size. The window runs within each partition, and a second,
small window over the partition totals supplies the offset from preceding partitions.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from postlens.storage import materialise

_FIRST_ROW = Window.unboundedPreceding
_LAST_ROW = Window.unboundedFollowing


def range_partition(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition by ``order`` and add the partition ID as ``_slice``.

    Partition boundaries are sampled, so read the result only once or materialise it.
    """
    return df.repartitionByRange(*order).withColumn("_slice", spark_partition_id())


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add ``<name>_through`` and ``<name>_total`` for each named measure.

    The first is the group's cumulative sum in ``order``, including the current row; the second is the group
    total. ``order`` must be unique within a group: aggregate equal values first, or add a key as a tiebreaker.
    """
    partitioned_df = materialise(range_partition(df, [*by, *order]))
    base_window = Window.partitionBy("_slice", *by).orderBy(*order)
    windows = {
        "through": base_window.rowsBetween(_FIRST_ROW, 0),
        "total": base_window.rowsBetween(_FIRST_ROW, _LAST_ROW),
    }
    sums = {
        f"{name}_{suffix}": F.sum(measures[name]).over(windows[suffix])
        for name in measures
        for suffix in windows
    }
    totals_df = partitioned_df.withColumns(sums)
    if partitioned_df.rdd.getNumPartitions() > 1:
        with_offsets_df = totals_df.withColumn("_run", struct("_slice", *by)).join(
            broadcast(_compute_partition_offsets(partitioned_df, by, measures)),
            "_run",
            "left",
        )
        totals_df = with_offsets_df.withColumns(
            {name: col(name) + coalesce(f"_{name}", lit(0)) for name in sums}
        )
    return totals_df.select(*df.columns, *sums)


def _compute_partition_offsets(
    partitioned_df: DataFrame, by: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """For groups that span partitions, sum each measure over preceding partitions and over all other partitions.

    Only the first and last group of a partition can cross a boundary, so there are at most two rows per partition.
    """
    group_window = Window.partitionBy(*by).orderBy("_slice")
    preceding_window = group_window.rowsBetween(_FIRST_ROW, -1)
    full_window = group_window.rowsBetween(_FIRST_ROW, _LAST_ROW)
    subtotals_df = partitioned_df.groupBy("_slice", *by).agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    return subtotals_df.select(
        struct("_slice", *by).alias("_run"),
        F.count("*").over(full_window).alias("_slices"),
        *(
            F.sum(name).over(preceding_window).alias(f"_{name}_through")
            for name in measures
        ),
        *(
            (F.sum(name).over(full_window) - col(name)).alias(f"_{name}_total")
            for name in measures
        ),
    ).filter(col("_slices") > 1)


def rank_features(
    summary_df: DataFrame, by: Sequence[str], weight: Column
) -> DataFrame:
    """Add ``importance_rank`` within each group, ordered by descending ``weight``, then ``feature_idx``.

    The input has one row per group and feature, so each group is small enough to sort as an array.
    """
    entry = struct(-weight, "feature_idx", struct(*summary_df.columns).alias("row"))
    sorted_df = summary_df.groupBy(*by).agg(
        sort_array(collect_list(entry)).alias("entries")
    )
    return sorted_df.select(posexplode("entries")).select(
        "col.row.*", (col("pos") + 1).alias("importance_rank")
    )


def value_counts(
    df: DataFrame, by: Sequence[str], value: str, weight: Column | None = None
) -> DataFrame:
    """Count each non-null ``value`` per group as ``n``, optionally weighting rows by ``weight``."""
    count = F.count("*") if weight is None else F.sum(weight)
    return df.filter(col(value).isNotNull()).groupBy(*by, value).agg(count.alias("n"))


def compute_cumulative_counts(
    df: DataFrame, by: Sequence[str], value: str, weight: Column | None = None
) -> DataFrame:
    """Return ``value_counts`` with the inclusive cumulative count ``n_through`` and the group total ``n_total``."""
    return with_running_totals(
        value_counts(df, by, value, weight), by, [value], {"n": col("n")}
    )


class Quantile:
    """Aggregate expressions over ``compute_cumulative_counts`` for one quantile of each group's first ``size`` rows.

    The quantile lies at the zero-based position ``probability * (size - 1)``. The position is stored as a ratio
    of integers, because floating-point error could put it just below an integer and select the wrong row.
    """

    def __init__(self, probability: float, size: str = "n_total") -> None:
        ratio = Fraction(probability).limit_denominator(100_000)
        self._unit = ratio.denominator
        self._position = (col(size) - 1) * ratio.numerator

    def below(self, ascending_col: Column) -> Column:
        """Return the value of ``ascending_col`` in the last row at or before the quantile position."""
        return F.min(
            when(col("n_through") * self._unit > self._position, ascending_col)
        )

    def above(self, ascending_col: Column) -> Column:
        """Return the value of ``ascending_col`` in the first row at or after the quantile position."""
        return F.min(
            when((col("n_through") - 1) * self._unit >= self._position, ascending_col)
        )

    def of(self, value: Column) -> Column:
        """Return the quantile of ``value``, linearly interpolated between the two adjacent rows."""
        lower = self.below(value).cast("double")
        upper = self.above(value).cast("double")
        return lower + (upper - lower) * (
            F.min(self._position % self._unit) / self._unit
        )


def compute_exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    probabilities: Mapping[str, float],
    weight: Column | None = None,
) -> DataFrame:
    """Return one row per group with ``n_rows`` and each named, linearly interpolated quantile, ignoring nulls."""
    quantiles = (
        Quantile(probability).of(col(value)).alias(name)
        for name, probability in probabilities.items()
    )
    return (
        compute_cumulative_counts(df, by, value, weight)
        .groupBy(*by)
        .agg(F.max("n_total").alias("n_rows"), *quantiles)
    )


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], dtype: str = "double"
) -> DataFrame:
    """Unpivot ``columns`` into ``feature`` and ``value`` rows, so that one job can summarise them all."""
    cast_df = df.selectExpr(*(f"CAST(`{name}` AS {dtype})" for name in columns))
    return cast_df.unpivot([], list(columns), "feature", "value")
