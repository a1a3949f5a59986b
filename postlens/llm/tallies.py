"""Count inside tasks, so that only sums or summaries of bounded size leave them."""

import math
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode

from postlens.llm.tasks import slice_batches, sanitise_text

MAX_PARTIAL_COUNT_ROWS = 1 << 20
MAX_STRING_BYTES = 64
MERGE_FAN_IN = 8

_SUMMARY_SCHEMA = "strings array<string>, counts array<bigint>"


def aggregate_counts(
    counts: Iterable[pa.Table], max_rows: int = MAX_PARTIAL_COUNT_ROWS
) -> Iterator[pa.Table]:
    """Sum ``n`` over equal values of the other columns. A tally that reaches ``max_rows`` is yielded and begun anew."""
    held, n_new = [], 0
    for table in counts:
        held.append(table)
        n_new += table.num_rows
        if 2 * n_new >= max_rows:
            held, n_new = [_sum_counts(held)], 0
            if held[0].num_rows >= max_rows:
                yield held.pop()
    if held:
        yield _sum_counts(held)


def _sum_counts(counts: list[pa.Table]) -> pa.Table:
    table = pa.concat_tables(counts)
    keys = [name for name in table.column_names if name != "n"]
    sums = table.group_by(keys, use_threads=False).aggregate([("n", "sum")])
    # The worker lives on, and Arrow would keep the room that its hash table took.
    pa.default_memory_pool().release_unused()
    return sums.rename_columns({"n_sum": "n"})


def frequent_strings(
    docs: DataFrame, text_column: str, split: Callable[[pa.Array], pa.Array], size: int
) -> DataFrame:
    """The ``rank``, from 0, of up to ``size`` of the most frequent ``string`` values that ``split`` finds in all texts.

    Nothing is shuffled by string. Each task sums up its texts in one summary of at most ``size`` strings, of up to
    ``MAX_STRING_BYTES``, that it met more than once, and the summaries are merged in a tree. A rare string may be
    passed over for another, so the result is meant to fill a lookup table that has an exact way for its misses.
    """

    def top(counts: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
        best = pa.table(
            {"string": pa.array([], pa.string()), "n": pa.array([], pa.int64())}
        )
        for tally in aggregate_counts(counts):
            is_short = pc.less_equal(
                pc.binary_length(tally["string"]), MAX_STRING_BYTES
            )
            repeated = tally.filter(pc.and_(pc.greater(tally["n"], 1), is_short))
            merged = _sum_counts([best, repeated]) if best.num_rows else repeated
            best = merged.take(pc.sort_indices(merged, [("n", "descending")])[:size])
        lists = [
            pa.ListArray.from_arrays([0, best.num_rows], column.combine_chunks())
            for column in best.columns
        ]
        yield pa.record_batch(lists, ["strings", "counts"])

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = (
            split(batch["text"]).value_counts()
            for batch in slice_batches(batches, "text")
        )
        return top(pa.table(pairs.flatten(), ["string", "n"]) for pairs in counts)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        return top(
            pa.table({"string": strings.values, "n": counts.values})
            for strings, counts in rows
        )

    texts = docs.select(sanitise_text(text_column).alias("text"))
    summaries = texts.mapInArrow(summarise, _SUMMARY_SCHEMA)
    n_summaries = max(texts.rdd.getNumPartitions(), 2)
    while n_summaries > 1:
        n_summaries = math.ceil(n_summaries / MERGE_FAN_IN)
        summaries = summaries.repartition(n_summaries).mapInArrow(
            merge, _SUMMARY_SCHEMA
        )
    return summaries.select(posexplode("strings").alias("rank", "string"))
