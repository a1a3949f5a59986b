"""Encode texts with a SentencePiece model using a table of distinct words, and decode token ids back to text.

No piece crosses the next word's start marker, so a text's token ids are the concatenated ids of its words, and each
distinct word only needs to be tokenised once. With a BPE model, words are also split at any other boundary that no
piece spans, such as before a comma or between digits, which leaves fewer rare words. The table has two parts:

- A bounded set of frequent words is broadcast with its token ids. These words would be hot keys in a join.
- All other words are shuffled by word, tokenised per partition, and joined back by document and position.

The intermediate form of a text is its ``outline`` column: each word's frequency rank, or 0 for a rare word.
"""

import hashlib
from collections.abc import Iterator
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
    xxhash64,
)
from sentencepiece import SentencePieceProcessor

from postlens.errors import InvalidInputError
from postlens.llm.arrays import (
    split_at_boundaries,
    search_sorted_keys,
    from_bytes,
    hash_strings,
    lengths_to_offsets,
    row_indices,
    to_bytes,
    to_lists,
)
from postlens.llm.tallies import MAX_STRING_BYTES, frequent_strings
from postlens.llm.tasks import (
    SLICE_BYTES,
    map_texts,
    share,
    slice_batches,
    slice_by_bytes,
    sanitise_text,
)

WORD_START_MARKER = "▁"
MAX_FREQUENT_WORDS = 1 << 20

_KEY_COLUMNS = ["id", "text_hash"]
# Appending these bytes to a serialised model disables its normaliser: they set normalizer_spec (field 3) to
# an empty character map (2), no dummy prefix (3) and no whitespace removal (4).
_WITHOUT_NORMALISER = bytes([3 << 3 | 2, 6, 2 << 3 | 2, 0, 3 << 3, 0, 4 << 3, 0])


class SentencePieceModel:
    """A SentencePiece model loaded from the bytes of a model file. Its pieces must not span words."""

    def __init__(self, model_proto: bytes) -> None:
        self.processor = SentencePieceProcessor(model_proto=model_proto)
        self._bare = SentencePieceProcessor(
            model_proto=model_proto + _WITHOUT_NORMALISER
        )
        pieces = [
            self.processor.id_to_piece(piece_id)
            for piece_id in range(self.processor.vocab_size())
        ]
        if any(
            WORD_START_MARKER in piece.lstrip(WORD_START_MARKER) for piece in pieces
        ):
            raise InvalidInputError(
                "The model has pieces that span words, so words cannot be encoded one by one."
            )
        # Build the word boundary lookup for byte pairs. Only BPE models have integer scores (their merge ranks).
        is_bpe = all(
            self.processor.get_score(piece_id).is_integer()
            for piece_id in range(len(pieces))
        )
        self._ends_word = (
            self._never_merged(pieces) if is_bpe else np.zeros((256, 256), bool)
        )
        self._ends_word[np.arange(256) != ord(" "), ord(" ")] = True
        can_encode_newline = self._bare.unk_id() not in self._bare.encode("\n")
        if can_encode_newline and not any("\n" in piece[1:] for piece in pieces):
            self._ends_word[:, ord("\n")] = True

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalise texts and split them into a ragged array of words, replacing start markers with spaces."""
        normalised = [
            self.processor.normalize(text).replace(WORD_START_MARKER, " ")
            for text in texts.to_pylist()
        ]
        data, offsets = to_bytes(pa.array(normalised, pa.string()))
        return split_at_boundaries(data, offsets, self._ends_word[data[:-1], data[1:]])

    def segment(self, words: pa.Array) -> pa.Array:
        """Return the varint-encoded token ids of each word."""
        ids = self._bare.encode(words.to_pylist(), num_threads=1)
        return _encode_varints(
            np.fromiter(chain.from_iterable(ids), np.int32),
            lengths_to_offsets([len(row) for row in ids]),
        )

    def _never_merged(self, pieces: list[str]) -> np.ndarray:
        """Return a mask of the byte pairs that straddle two characters which are never merged into one token.

        A run of unknown characters gets a single id, so at least one of the two must be known to the model.
        """
        text_pieces = {
            piece.replace(WORD_START_MARKER, " ")
            for i, piece in enumerate(pieces)
            if not self.processor.is_byte(i)
        }
        has_byte_fallback = any(map(self.processor.is_byte, range(len(pieces))))
        is_known = np.array(
            [
                has_byte_fallback or (byte < 128 and chr(byte) in text_pieces)
                for byte in range(256)
            ]
        )
        is_char_start = np.array([not 0x80 <= byte < 0xC0 for byte in range(256)])
        is_boundary = np.logical_or.outer(is_known, is_known) & is_char_start
        for pair in {
            pair for piece in text_pieces for pair in pairwise(piece.encode())
        }:
            is_boundary[pair] = False
        return is_boundary


class _WordTable:
    """The model and a token id lookup table for frequent words, ranked from 1 by descending frequency."""

    def __init__(
        self, model: SentencePieceModel, words: pa.Array, packed_ids: pa.Array
    ) -> None:
        self.model = model
        self._words = words
        self._packed_ids = packed_ids

    @cached_property
    def _index(self) -> tuple[np.ndarray, np.ndarray]:
        hashes = np.concatenate(
            [hash_strings(self._words[rows]) for rows in slice_by_bytes(self._words)]
        )
        sort_order = np.argsort(hashes)
        return hashes[sort_order], sort_order.astype(np.int32)

    def numbers(self, words: pa.Array) -> np.ndarray:
        """Return the frequency rank of each word, or 0 if it is not in the table."""
        if not len(self._words) or not len(words):
            return np.zeros(len(words), np.int32)
        encoded = words.dictionary_encode()
        hashes, rows = self._index
        candidate_rows = rows[
            search_sorted_keys(hashes, hash_strings(encoded.dictionary))[0]
        ]
        is_match = pc.equal(
            self._words.take(candidate_rows), encoded.dictionary
        ).to_numpy(zero_copy_only=False)
        return ((candidate_rows + 1) * is_match)[encoded.indices.to_numpy()]

    def packed_ids(self, ranks: np.ndarray, rare_word_ids: pa.Array) -> pa.Array:
        """Look up the varint-encoded token ids for each rank, filling zero ranks from ``rare_word_ids`` in order."""
        is_rare = ranks == 0
        return pc.replace_with_mask(
            self._packed_ids.take(pa.array(ranks - 1, mask=is_rare)),
            is_rare,
            rare_word_ids,
        )


def encode(
    docs: DataFrame,
    model: SentencePieceModel,
    add_bos: bool = True,
    add_eos: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_frequent_words: int = MAX_FREQUENT_WORDS,
) -> DataFrame:
    """Return each row's id and token ``ids``, identical to encoding the full text with the sentencepiece library.

    Null text is treated as empty and produces only the BOS and EOS ids. There is one output row per input row, even
    for null or duplicate ids. ``max_frequent_words`` limits the broadcast size and does not affect the result.
    """
    bos = [model.processor.bos_id()] * add_bos
    eos = [model.processor.eos_id()] * add_eos
    if -1 in bos + eos:
        raise InvalidInputError("The model has no begin or no end id.")
    # The join key is shuffled with every rare word, so only include a text hash if document ids are not unique.
    has_duplicate_ids = (
        not docs.groupBy(col(id_column).alias("id"))
        .count()
        .filter("count > 1")
        .isEmpty()
    )
    text_hash = xxhash64(text_column) if has_duplicate_ids else lit(0)
    texts = docs.select(id_column, text_hash, sanitise_text(text_column)).toDF(
        *_KEY_COLUMNS, "text"
    )
    word_table = _broadcast_frequent_words(texts, model, max_frequent_words)

    def assemble_token_ids(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "outline", SLICE_BYTES // 4):
            ranks, offsets = _decode_varints(*to_bytes(batch["outline"]))
            data, word_offsets = to_bytes(
                word_table.value.packed_ids(ranks, batch["fillers"].flatten())
            )
            ids, offsets = _decode_varints(data, word_offsets[offsets])
            insert_positions = np.column_stack([offsets[:-1], offsets[1:]])[
                :, [add_bos, add_eos]
            ]
            ids = np.insert(ids, insert_positions.ravel(), (bos + eos) * batch.num_rows)
            offsets = offsets + insert_positions.shape[1] * np.arange(len(offsets))
            yield pa.record_batch({"id": batch["id"], "ids": to_lists(ids, offsets)})

    joined = (
        _encode_frequent_words(texts, word_table)
        .join(_encode_rare_words(texts, word_table), "key", "left")
        .select("key.id", "outline", "fillers")
    )
    return joined.mapInArrow(
        assemble_token_ids, _output_schema(texts, ["id"], "ids array<int>")
    ).toDF(id_column, "ids")


def decode(
    spark: SparkSession, model: SentencePieceModel, ids: Column | str = "ids"
) -> Column:
    """Decode each list of token ids with the sentencepiece library. Null decodes to an empty string."""
    broadcast_model = share(spark, model)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                broadcast_model.value.processor.decode(row) if len(row) else ""
                for row in _rows(id_lists)
            ],
            pa.string(),
        )

    return arrow_udf(decode_batch, "string")(ids)


def ids_sha256(ids: Column | str = "ids") -> Column:
    """Return the SHA-256 hex digest of each list of ids, serialised as little-endian unsigned 32-bit integers."""

    def hash_batch(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [hashlib.sha256(row.astype("<u4")).hexdigest() for row in _rows(id_lists)]
        )

    return arrow_udf(hash_batch, "string")(ids)


def _broadcast_frequent_words(
    texts: DataFrame, model: SentencePieceModel, max_words: int
) -> Broadcast:
    """Find and tokenise the frequent words on the executors, and broadcast them as a ``_WordTable``."""
    spark = texts.sparkSession
    broadcast_model = share(spark, model)
    words = frequent_strings(
        texts, "text", lambda batch: broadcast_model.value.split(batch)[0], max_words
    )
    ids = map_texts(
        "string", lambda batch: broadcast_model.value.segment(batch), "binary"
    )
    rows = (
        words.repartition(spark.sparkContext.defaultParallelism)
        .withColumn("ids", ids)
        .toArrow()
        .sort_by("rank")
    )
    return share(
        spark,
        _WordTable(
            model, rows["string"].combine_chunks(), rows["ids"].combine_chunks()
        ),
    )


def _encode_frequent_words(texts: DataFrame, word_table: Broadcast) -> DataFrame:
    """Return each text's join ``key`` and its varint-encoded word ranks as ``outline``."""

    def encode_ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            words, offsets = word_table.value.model.split(batch["text"])
            yield batch.select(_KEY_COLUMNS).append_column(
                "outline", _encode_varints(word_table.value.numbers(words), offsets)
            )

    word_ranks = texts.mapInArrow(
        encode_ranks, _output_schema(texts, _KEY_COLUMNS, "outline binary")
    )
    return word_ranks.select(struct(*_KEY_COLUMNS).alias("key"), "outline")


def _encode_rare_words(texts: DataFrame, word_table: Broadcast) -> DataFrame:
    """Return the join ``key`` of each text with rare words, and their varint-encoded ids in order as ``fillers``."""

    def extract_rare_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            words, offsets = word_table.value.model.split(batch["text"])
            rare_indices = np.flatnonzero(word_table.value.numbers(words) == 0)
            rows = row_indices(rare_indices, offsets)
            occurrences = (
                batch.select(_KEY_COLUMNS)
                .take(rows)
                .append_column(
                    "position", pa.array(rare_indices - offsets[rows], pa.int32())
                )
            )
            yield occurrences.append_column("word", words.take(rare_indices))

    def tokenise_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "word"):
            encoded = batch["word"].dictionary_encode()
            ids = word_table.value.model.segment(encoded.dictionary).take(
                encoded.indices
            )
            yield batch.drop_columns("word").append_column("ids", ids)

    rare_words = texts.mapInArrow(
        extract_rare_words,
        _output_schema(texts, _KEY_COLUMNS, "position int, word string"),
    )
    # A word that is too long to broadcast may still be frequent, so salt it by document to avoid skew.
    salt = when(octet_length("word") > MAX_STRING_BYTES, F.hash(*_KEY_COLUMNS))
    by_word = rare_words.repartition("word", salt).sortWithinPartitions("word")
    tokenised = by_word.mapInArrow(
        tokenise_words, _output_schema(texts, _KEY_COLUMNS, "position int, ids binary")
    )
    # Duplicate rows share a join key, so use collect_set to deduplicate their rare words.
    ordered_ids = sort_array(collect_set(struct("position", "ids")))["ids"]
    # Each task has few rare words per text, so partial aggregation would only increase the shuffle size.
    by_text = tokenised.select(
        struct(*_KEY_COLUMNS).alias("key"), "position", "ids"
    ).repartition("key")
    return by_text.groupBy("key").agg(ordered_ids.alias("fillers"))


def _rows(lists: pa.Array) -> list[np.ndarray]:
    return np.split(
        lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().fill_null(0))[:-1]
    )


def _output_schema(df: DataFrame, columns: list[str], extra_ddl: str) -> str:
    return f"{df.select(columns).schema.toDDL()}, {extra_ddl}"


def _encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each row of non-negative integers as LEB128 varints (seven bits per byte), to store small values compactly."""
    starts = lengths_to_offsets(1 + sum(values >> bits > 0 for bits in (7, 14, 21, 28)))
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(positions):
        has_more = values > 127
        data[positions] = values & 127 | has_more << 7
        positions, values = positions[has_more] + 1, values[has_more] >> 7
    return from_bytes(data, starts[offsets], pa.binary())


def _decode_varints(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a ragged array of LEB128 bytes into a ragged array of integers."""
    ends = np.flatnonzero(data < 128)
    values = data[ends].astype(np.int32)
    sizes = np.diff(ends, prepend=-1)
    for bytes_read in range(1, sizes.max(initial=0)):
        pending = np.flatnonzero(sizes > bytes_read)
        values[pending] = values[pending] << 7 | data[ends[pending] - bytes_read] & 127
    return values, np.searchsorted(ends, offsets)
