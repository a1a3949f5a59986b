"""Identify languages using prediction by partial matching (PPM) compression (Cleary and Witten, 1984).

Each language has a tree of byte contexts, from ``order`` bytes down to zero, with counts of the bytes that followed.
A byte is encoded in the longest context where it was observed, plus an escape cost for each longer context. Counts are
frozen after training, so each text is scored independently. The language with the shortest code length is predicted.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, shiftright

from postlens.errors import InvalidInputError
from postlens.frames import collect_bounded
from postlens.llm.arrays import search_sorted_keys, row_sums, to_bytes, translate
from postlens.llm.tallies import aggregate_counts
from postlens.llm.tasks import map_texts, share, slice_batches, sanitise_text
from postlens.operators.lookups import join_group_stats
from postlens.storage import materialise

UNDETERMINED = "und"
MAX_ORDER = 6
MAX_MODEL_ENTRIES = 10_000_000
WINDOW_BYTES = 2 << 20
# A byte that costs more bits than this is treated as foreign to the language. Relative to the 8-bit uncompressed
# baseline, its penalty then roughly equals the saving on a typical byte of that language.
FOREIGN_BYTE_BITS = 12

_LETTER = r"\p{L}"
_SPACE = 0x20
_PADDING = 0xFF  # Never occurs in valid UTF-8.
_LETTER_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)
)


class ContextTree:
    """PPM context counts for one language, using escape method C with exclusion.

    An entry's key packs a leading 1, the context bytes and the next byte into one base-256 number.
    For every entry, the tree must also contain the entry for the same byte in the next shorter context.
    ``totals`` holds the count of each entry's context. Any part not covered by entries is added to the escape count.
    """

    def __init__(
        self, keys: np.ndarray, counts: np.ndarray, totals: np.ndarray, order: int
    ) -> None:
        sort_idx = np.argsort(keys)
        self.order = order
        self.keys = keys[sort_idx]
        self.counts = counts[sort_idx]
        self.contexts, starts, self.n_symbols = np.unique(
            self.keys >> 8, return_index=True, return_counts=True
        )
        self.totals = totals[sort_idx][starts]
        self.escapes = (
            self.n_symbols + self.totals - np.add.reduceat(self.counts, starts)
        )

        backoff_counts = np.zeros_like(self.counts)
        for length in range(1, order + 1):
            mask = self.keys >> 8 * (length + 1) == 1
            backoff_counts[mask] = self.counts[
                np.searchsorted(self.keys, _context_key(self.keys[mask], length - 1))
            ]
        # Escaping from a context excludes its bytes. Store their total count in the next shorter context.
        self.ruled_out = np.add.reduceat(backoff_counts, starts)

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        excluded = 0
        for length in range(self.order, -1, -1):
            keys = _context_key(ngrams[pending], length)
            context_idx, has_context = search_sorted_keys(self.contexts, keys >> 8)
            entry_idx, has_entry = search_sorted_keys(self.keys, keys)
            weight = np.where(
                has_entry, self.counts[entry_idx], self.escapes[context_idx]
            )
            total = self.totals[context_idx] - excluded + self.n_symbols[context_idx]
            bits[pending] += np.log2(np.where(has_context, total / weight, 1.0))
            pending = pending[~has_entry]
            excluded = (has_context * self.ruled_out[context_idx])[~has_entry]
        bits[pending] += np.log2(256 - self.n_symbols[0])
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """A language identification model with one context tree per language, keyed by name."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's code length in bits per language, its number of encoded bytes and its excess bits.

        The excess is the total by which the costs of individual bytes exceed ``FOREIGN_BYTE_BITS``.
        """
        bits = np.zeros((len(texts), len(self.trees)))
        n_bytes = np.zeros(len(texts), np.int64)
        excess = np.zeros_like(bits)
        for ngrams, offsets in _byte_ngrams(texts, self.order):
            encoded = pa.array(ngrams).dictionary_encode()
            unique_ngrams = encoded.dictionary.to_numpy()
            ngram_idx = encoded.indices.to_numpy().astype(np.intp)
            sort_idx = np.argsort(unique_ngrams)
            costs = np.empty(len(unique_ngrams))
            for language_idx, tree in enumerate(self.trees.values()):
                costs[sort_idx] = tree.code_lengths(unique_ngrams[sort_idx])
                bits[:, language_idx] += row_sums(costs[ngram_idx], offsets)
                excess[:, language_idx] += row_sums(
                    np.maximum(costs - FOREIGN_BYTE_BITS, 0)[ngram_idx], offsets
                )
            n_bytes += np.diff(offsets)
        return bits, n_bytes, excess

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Predict languages for a batch of texts. See ``identify_language`` for the returned fields."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        bits_per_byte = np.full(len(texts), np.nan)
        valid_rows = np.flatnonzero(
            [any(map(str.isalpha, text)) for text in texts.to_pylist()]
        )
        if self.trees and len(valid_rows):
            bits, n_bytes, excess = self.code_lengths(texts.take(valid_rows))
            corpus_sizes = np.array([tree.totals[0] for tree in self.trees.values()])
            bits_with_prior = bits + np.log2(corpus_sizes.sum() / corpus_sizes)
            best_idx = bits_with_prior.argmin(axis=1)
            # A given text's excess grows with corpus size. Add it to the uncompressed baseline so that it cancels out.
            all_bits = np.column_stack(
                [
                    bits_with_prior,
                    8.0 * n_bytes + excess[np.arange(len(valid_rows)), best_idx],
                ]
            )
            predictions[valid_rows] = np.array(list(self.trees), object)[best_idx]
            scores[valid_rows] = np.exp2(
                -np.logaddexp2.reduce(
                    bits_with_prior.min(axis=1, keepdims=True) - all_bits, axis=1
                )
            )
            bits_per_byte[valid_rows] = (
                bits[np.arange(len(valid_rows)), best_idx] / n_bytes
            )
        fields = [
            pa.array(predictions, pa.string()),
            pa.array(scores),
            pa.array(bits_per_byte, from_pandas=True),
        ]
        return pa.StructArray.from_arrays(
            fields, ["lang_pred", "score", "bits_per_byte"]
        )


def fit_languages(
    docs: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    order: int = 4,
    min_share: float = 1e-6,
) -> LanguageModel:
    """Fit a model on labelled texts. Rows with a null label or no letters are ignored; duplicates are counted.

    An entry covering less than ``min_share`` of its language's bytes is pruned and its count is added to its context's
    escape count. This limits a tree to ``1 / min_share`` entries per context length, regardless of corpus size.
    Context lengths too short to exceed that limit are never pruned, so rare scripts are retained in any corpus.
    """
    if not 0 <= order <= MAX_ORDER:
        raise InvalidInputError(f"The order must lie between 0 and {MAX_ORDER}.")

    def count_slice_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in slice_batches(batches, "text"):
            for language in batch["lang"].unique():
                for ngrams, _ in _byte_ngrams(
                    batch["text"].filter(pc.equal(batch["lang"], language)), order
                ):
                    unique_ngrams, counts = np.unique(ngrams, return_counts=True)
                    yield pa.table(
                        {
                            "lang": pa.repeat(language, len(unique_ngrams)),
                            "gram": unique_ngrams,
                            "n": counts,
                        }
                    )

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            batch
            for counts in aggregate_counts(count_slice_ngrams(batches))
            for batch in counts.to_batches()
        )

    labelled_docs = docs.select(
        col(label_column).cast("string").alias("lang"),
        sanitise_text(text_column).alias("text"),
    )
    training_docs = labelled_docs.where(
        col("lang").isNotNull() & col("text").rlike(_LETTER)
    )
    ngram_counts = training_docs.mapInArrow(
        count_partition_ngrams, "lang string, gram bigint, n bigint"
    )
    keys = array(*(_context_key(col("gram"), length) for length in range(order + 1)))
    entries = materialise(
        ngram_counts.withColumn("key", explode(keys))
        .groupBy("lang", "key")
        .agg(F.sum("n").alias("n"))
    )

    language_stats = entries.groupBy("lang").agg(
        count("*").alias("n_rows"), (F.sum("n") / (order + 1)).alias("n_bytes")
    )
    with_totals = entries.withColumn(
        "total", F.sum("n").over(Window.partitionBy("lang", shiftright("key", 8)))
    )
    n_short_lengths = sum(
        256 ** (length + 1) * min_share <= 1 for length in range(order + 1)
    )
    is_short = col("key") < 2 << 8 * n_short_lengths
    is_frequent = col("n") >= col("n_bytes") * min_share
    retained_entries = join_group_stats(with_totals, language_stats, ["lang"]).where(
        is_short | is_frequent
    )
    table = collect_bounded(
        retained_entries.select("lang", "key", "n", "total"),
        MAX_MODEL_ENTRIES,
        "contexts; raise min_share",
    )
    trees = {}
    for language in sorted(table["lang"].unique().to_pylist()):
        lang_table = table.filter(pc.equal(table["lang"], language))
        trees[language] = ContextTree(
            lang_table["key"].to_numpy(),
            lang_table["n"].to_numpy(),
            lang_table["total"].to_numpy(),
            order,
        )
    return LanguageModel(order, trees)


def identify_language(
    spark: SparkSession, model: LanguageModel, text: Column | str = "text"
) -> Column:
    """Return a struct column with the full text's ``lang_pred``, and its ``score`` and ``bits_per_byte`` in that language.

    The score is the language's posterior probability. Uncompressed encoding is included as a baseline hypothesis, so
    an unknown script scores near 0. Against that baseline, the cost of a byte is capped at ``FOREIGN_BYTE_BITS``, so
    the penalty for a foreign quotation does not grow with corpus size. Ties go to the language name that sorts first.
    Null texts and texts without letters return "und" with score 0, as do all texts if the model has no trained
    languages.
    """
    broadcast_model = share(spark, model)
    result_type = "struct<lang_pred: string, score: double, bits_per_byte: double>"
    return map_texts(
        text, lambda texts: broadcast_model.value.predict(texts), result_type
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the unchanged rows whose language score exceeds ``min_score``. Texts without letters are always dropped.

    A model with no trained languages cannot score texts, so it keeps all other rows.
    """
    if not model.trees:
        return docs.where(sanitise_text(text_column).rlike(_LETTER))
    return docs.where(
        identify_language(docs.sparkSession, model, text_column)["score"] > min_score
    )


def _context_key(gram: np.ndarray | Column, length: int) -> np.ndarray | Column:
    """Return the key for an n-gram's last byte in its context of ``length`` bytes."""
    sentinel_bit = 1 << 8 * (length + 1)
    return gram % sentinel_bit + sentinel_bit


def _byte_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pack each byte and the ``order`` bytes before it into an integer. Yield ragged chunks with one row per text.

    Case, digits and punctuation carry little language signal, so each text is normalised to lower-case words, each
    followed by one space.
    """
    padding = bytes([_PADDING]) * (order + 1)
    lowered = pc.utf8_lower(texts).cast(pa.binary())
    data, _ = to_bytes(pc.binary_join_element_wise(padding, lowered, b"", b" "))
    data = translate(data, _LETTER_BYTES)
    is_space = data == _SPACE
    data = data[~(is_space & np.roll(is_space, 1))]

    is_padding = data == _PADDING
    is_encoded = ~(is_padding | np.roll(is_padding, 1))
    text_starts = np.append(np.flatnonzero(is_padding)[:: len(padding)], len(data))
    sliding_view = np.ndarray(
        len(data), ">i8", np.concatenate([np.zeros(7, np.uint8), data]), strides=1
    )
    for start in range(0, len(data), WINDOW_BYTES):
        positions = start + np.flatnonzero(is_encoded[start : start + WINDOW_BYTES])
        ngrams = sliding_view[positions].astype(np.int64) & (1 << 8 * (order + 1)) - 1
        yield ngrams, np.searchsorted(positions, text_starts)
