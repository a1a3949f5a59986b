"""Detect benchmark contamination in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

In each sliding window, the word k-gram with the smallest hash is selected as a fingerprint. Identical windows select
the same k-gram, so a document and a benchmark item that share a window also share a fingerprint. Documents and items
are joined on fingerprint, and each match is extended word by word in both directions. Hashes only generate
candidates; matches are verified against the actual words.

A fixed-size Bloom filter drops nearly all fingerprints of clean text before the join, so the corpus is read once and
never shuffled.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_position,
    array_prepend,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    zip_with,
)

from postlens.errors import InvalidInputError
from postlens.llm.arrays import (
    Words,
    ngram_hashes,
    mix64,
    lengths_to_offsets,
    positions_in_row,
    row_indices,
    to_lists,
)
from postlens.llm.key_sets import KeySet
from postlens.llm.tasks import row_key, share, slice_batches, sanitise_text
from postlens.operators import lookups
from postlens.storage import materialise_as_parquet

NGRAM_SIZE = 6
FILTER_SLOTS = 1 << 20
SALT_BUCKETS = 32

# Each fingerprint stores the context words of all windows containing its k-gram, which starts at words[lead].
_FINGERPRINT_SCHEMA = "struct<window: int, fingerprint: bigint, position: int, lead: int, words: array<string>>"


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    gram: int = NGRAM_SIZE,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Find the word spans in each row of ``docs`` that match a window of any benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is ``window``
    consecutive words of an item; a shorter item is one window. Every occurrence is found regardless of ``gram``.

    The result has the id, ``n_words``, ``spans`` (the merged matching word ranges, end exclusive), ``n_hit``,
    the sorted, distinct ``item_ids`` and ``contaminated``. Null and empty texts have no words. Each row of ``docs``
    is evaluated independently, even if its id is null or duplicated. An item with a null id still matches but is
    omitted from ``item_ids``.
    """
    if not 1 <= gram <= window:
        raise InvalidInputError(
            "A k-gram must have at least one word and fit into a window."
        )
    item_fingerprints = _item_fingerprints(
        items, item_id_column, item_text_column, window, gram
    )
    window_sizes = sorted(
        row.window for row in item_fingerprints.select("window").distinct().collect()
    ) or [window]
    bloom_filter = share(docs.sparkSession, _build_bloom_filter(item_fingerprints))

    def passes_bloom_filter(
        fingerprints: np.ndarray, _window: int, _n_words: np.ndarray
    ) -> np.ndarray:
        slots, bits = _bloom_filter_bits(fingerprints)
        return bloom_filter.value[slots] & bits == bits

    winnowed = _winnow(
        docs, id_column, text_column, window_sizes, gram, passes_bloom_filter
    )
    fingerprinted_docs = materialise_as_parquet(
        winnowed.withColumn("row", monotonically_increasing_id()), "winnowed"
    )
    matches = _extend_matches(
        _join_fingerprints(
            fingerprinted_docs.select("row", inline("prints")), item_fingerprints
        )
    )
    matches_by_doc = matches.groupBy("row").agg(
        _merge_ranges(sort_array(collect_set(struct("start", "end")))).alias("spans"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )

    candidate_docs = (
        fingerprinted_docs.filter(size("prints") > 0)
        .drop("prints")
        .join(matches_by_doc, "row", "left")
    )
    all_docs = (
        fingerprinted_docs.filter(size("prints") == 0)
        .drop("prints")
        .unionByName(candidate_docs, allowMissingColumns=True)
    )
    spans = coalesce("spans", array())
    return all_docs.select(
        col("id").alias(id_column),
        "n_words",
        spans.alias("spans"),
        aggregate(
            spans,
            lit(0).cast("bigint"),
            lambda acc, span: acc + span["end"] - span["start"],
        ).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        (size(spans) > 0).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``find_contamination`` does not flag, unchanged. Null and empty texts are kept."""
    key = row_key(id_column, text_column).alias("key")
    keyed_docs = docs.select(key, col(text_column).alias("text"))
    report = find_contamination(
        keyed_docs, items, window, min(NGRAM_SIZE, window), id_column="key"
    )
    contaminated_keys = KeySet(report.filter("contaminated").select("key"))
    return contaminated_keys.drop(docs.select(struct("*").alias("row"), key)).select(
        "row.*"
    )


def _winnow(
    df: DataFrame,
    id_column: str,
    text_column: str,
    window_sizes: Sequence[int],
    gram: int,
    predicate: Callable[[np.ndarray, int, np.ndarray], np.ndarray],
) -> DataFrame:
    """Return each text's ``id``, ``n_words`` and filtered fingerprints (``prints``) for all window sizes.

    ``predicate`` receives the fingerprints, their window size and the word count of each fingerprint's text, and
    returns a mask of the fingerprints to keep.
    """

    def winnow_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            words = Words.of(batch["text"])
            hashes = words.hashes()
            n_words = np.diff(words.offsets)
            text_indices = np.repeat(np.arange(len(n_words)), n_words)
            n_remaining = words.offsets[text_indices + 1] - np.arange(len(hashes))
            selected = []
            for window in window_sizes:
                positions, fingerprints = _window_minima(
                    hashes, n_remaining >= window, window, min(gram, window)
                )
                mask = predicate(fingerprints, window, n_words[text_indices[positions]])
                selected.append(
                    np.stack(
                        [
                            positions[mask],
                            fingerprints[mask],
                            np.full(mask.sum(), window),
                        ]
                    )
                )
            fingerprints = _with_context(words, np.concatenate(selected, axis=1), gram)
            yield pa.record_batch(
                {"id": batch["id"], "n_words": n_words, "prints": fingerprints}
            )

    texts = df.select(
        col(id_column).alias("id"), sanitise_text(text_column).alias("text")
    )
    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(
        winnow_batches,
        f"id {id_type}, n_words bigint, prints array<{_FINGERPRINT_SCHEMA}>",
    )


def _window_minima(
    hashes: np.ndarray, is_window_start: np.ndarray, window: int, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and fingerprints of the k-grams that are the rightmost minimum of any window."""
    ngrams = ngram_hashes(hashes, gram)
    min_hashes = ngrams.copy()
    min_offsets = np.zeros(len(ngrams), np.int32)
    for step in range(1, window - gram + 1):
        np.maximum(
            min_offsets[:-step],
            (ngrams[step:] <= min_hashes[:-step]) * np.int32(step),
            out=min_offsets[:-step],
        )
        np.minimum(min_hashes[:-step], ngrams[step:], out=min_hashes[:-step])
    starts = np.flatnonzero(is_window_start)
    is_selected = np.zeros(len(ngrams), bool)
    is_selected[starts + min_offsets[starts]] = True
    positions = np.flatnonzero(is_selected)
    # Minima are skewed towards low values, so rehash them to get a uniform distribution.
    return positions, mix64(ngrams[positions]).view(np.int64)


def _with_context(
    words: Words, fingerprint_matrix: np.ndarray, gram: int
) -> pa.ListArray:
    """Build each text's ``_FINGERPRINT_SCHEMA`` structs from rows of positions, fingerprints and window sizes."""
    positions, fingerprints, window_sizes = fingerprint_matrix[
        :, np.argsort(fingerprint_matrix[0], kind="stable")
    ]
    text_indices = row_indices(positions, words.offsets)
    ngram_sizes = np.minimum(window_sizes, gram)
    context_starts = np.maximum(
        positions + ngram_sizes - window_sizes, words.offsets[text_indices]
    )
    lengths = (
        np.minimum(positions + window_sizes, words.offsets[text_indices + 1])
        - context_starts
    )
    fields = {
        "window": window_sizes.astype(np.int32),
        "fingerprint": fingerprints,
        "position": (positions - words.offsets[text_indices]).astype(np.int32),
        "lead": (positions - context_starts).astype(np.int32),
        "words": to_lists(
            words.spelled(
                np.repeat(context_starts, lengths) + positions_in_row(lengths)
            ),
            lengths_to_offsets(lengths),
        ),
    }
    return to_lists(
        pa.record_batch(fields).to_struct_array(),
        np.searchsorted(positions, words.offsets),
    )


def _item_fingerprints(
    items: DataFrame, id_column: str, text_column: str, window: int, gram: int
) -> DataFrame:
    """Fingerprint each benchmark item, capping the window size at the item's word count."""

    def matches_window_size(
        _fingerprints: np.ndarray, window_size: int, n_words: np.ndarray
    ) -> np.ndarray:
        return np.minimum(n_words, window) == window_size

    winnowed = _winnow(
        items, id_column, text_column, range(1, window + 1), gram, matches_window_size
    )
    fingerprints = winnowed.select("id", inline("prints")).drop("position").distinct()
    return materialise_as_parquet(
        fingerprints.withColumnsRenamed(
            {name: f"item_{name}" for name in ("id", "lead", "words")}
        ),
        "item-prints",
    )


def _bloom_filter_bits(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each fingerprint's slot in a blocked Bloom filter and a mask of the four bits it sets."""
    bits = np.zeros(len(fingerprints), np.int64)
    for shift in (32, 38, 44, 50):
        bits |= 1 << (fingerprints >> shift & 63)
    return fingerprints & FILTER_SLOTS - 1, bits


def _build_bloom_filter(item_fingerprints: DataFrame) -> np.ndarray:
    """Build a Bloom filter of ``FILTER_SLOTS`` 64-bit words. A saturated filter slows the join but loses no matches."""

    def compute_bitmasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(_bloom_filter_bits(batch["fingerprint"].to_numpy())),
                ["slot", "bits"],
            )

    bitmasks = item_fingerprints.select("fingerprint").mapInArrow(
        compute_bitmasks, "slot bigint, bits bigint"
    )
    used_slots = bitmasks.groupBy("slot").agg(bit_or("bits").alias("bits")).toArrow()
    bloom_filter = np.zeros(FILTER_SLOTS, np.int64)
    bloom_filter[used_slots["slot"].to_numpy()] = used_slots["bits"].to_numpy()
    return bloom_filter


def _join_fingerprints(
    doc_fingerprints: DataFrame, item_fingerprints: DataFrame
) -> DataFrame:
    """Join documents to items on window size and fingerprint.

    If the item side is too large to broadcast, salt the join key to avoid skew when many documents quote the same
    passage.
    """
    if item_fingerprints.count() <= lookups.MAX_BROADCAST_ROWS:
        return doc_fingerprints.join(
            broadcast(item_fingerprints), ["window", "fingerprint"]
        )
    salted_docs = doc_fingerprints.withColumn(
        "salt", pmod(F.hash("row"), lit(SALT_BUCKETS))
    )
    replicated_items = item_fingerprints.withColumn(
        "salt", explode(sequence(lit(0), lit(SALT_BUCKETS - 1)))
    )
    return salted_docs.join(replicated_items, ["window", "fingerprint", "salt"])


def _extend_matches(candidate_pairs: DataFrame) -> DataFrame:
    """Extend each fingerprint match in both directions and keep the document word ranges at least one window long."""

    def reversed_prefix(words_column: str, lead_column: str) -> Column:
        return reverse(F.slice(words_column, 1, lead_column))

    def suffix(words_column: str, lead_column: str) -> Column:
        return F.slice(words_column, col(lead_column) + 1, "window")

    def count_matching_words(get_context: Callable[[str, str], Column]) -> Column:
        is_equal = zip_with(
            get_context("words", "lead"),
            get_context("item_words", "item_lead"),
            lambda a, b: a.eqNullSafe(b),
        )
        return array_position(array_append(is_equal, False), False) - 1

    start = col("position") - count_matching_words(reversed_prefix)
    end = col("position") + count_matching_words(suffix)
    ranges = candidate_pairs.select(
        "row", "item_id", "window", start.alias("start"), end.alias("end")
    )
    return ranges.filter(col("end") - col("start") >= col("window"))


def _merge_ranges(ranges: Column) -> Column:
    """Merge overlapping or adjacent ranges, sorted by start, into disjoint spans.

    With starts and ends sorted independently, a gap occurs exactly where a start exceeds the previous end.
    """
    starts = array_append(ranges["start"], None)
    ends = array_prepend(sort_array(ranges["end"]), None)
    boundary_pairs = zip_with(
        ends, starts, lambda end, start: struct(end.alias("end"), start.alias("start"))
    )
    gaps = F.filter(
        boundary_pairs, lambda pair: coalesce(pair["start"] > pair["end"], lit(True))
    )
    return zip_with(
        array_compact(gaps["start"]),
        array_compact(gaps["end"]),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
