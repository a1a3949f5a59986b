"""Join per-group statistics back onto rows, handling skewed join keys."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from postlens.storage import materialise

MAX_BROADCAST_ROWS = 200_000


class GroupStats:
    """A materialised lookup table with one row of statistics per group.

    ``stats`` must give each group's size in ``n_rows``. A small table is broadcast in full. Otherwise only the hot
    keys are broadcast: groups with more than 1 / ``max_broadcast_rows`` of all rows, of which there can be at most
    ``max_broadcast_rows``. The remaining groups are small enough for a shuffle join.
    """

    def __init__(
        self,
        stats: DataFrame,
        group_cols: Sequence[str],
        max_broadcast_rows: int | None = None,
    ) -> None:
        self._keys = {name: f"_group_{name}" for name in group_cols}
        self._table = materialise(stats).withColumnsRenamed(
            {**self._keys, "n_rows": "_group_size"}
        )
        self._max_broadcast_rows = max_broadcast_rows or MAX_BROADCAST_ROWS
        self.n_groups, self._n_rows = self._table.agg(
            count("*"), F.sum("_group_size")
        ).first()

    def attach(
        self, df: DataFrame, how: Literal["inner", "left"] = "inner"
    ) -> DataFrame:
        """Join the statistics onto ``df`` using null-safe equality. Only a left join keeps unmatched rows."""
        join_cond = [col(name).eqNullSafe(col(key)) for name, key in self._keys.items()]
        if self.n_groups <= self._max_broadcast_rows:
            joined = df.join(broadcast(self._table), join_cond, how)
        else:
            is_hot = col("_group_size") > self._n_rows / self._max_broadcast_rows
            hot_stats = broadcast(self._table.filter(is_hot))
            cold_joined = df.join(hot_stats, join_cond, "left_anti").join(
                self._table.filter(~is_hot), join_cond, how
            )
            joined = df.join(hot_stats, join_cond).unionByName(cold_joined)
        return joined.drop(*self._keys.values(), "_group_size")


def join_group_stats(
    df: DataFrame,
    stats: DataFrame,
    group_cols: Sequence[str],
    max_broadcast_rows: int | None = None,
) -> DataFrame:
    """Inner-join the per-group ``stats`` onto ``df``; see ``GroupStats``."""
    return GroupStats(stats, group_cols, max_broadcast_rows).attach(df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialise a narrow DataFrame and add a broadcast hint if it has at most ``MAX_BROADCAST_ROWS`` rows."""
    df = materialise(df)
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df
