"""Compute exact token counts without tokenising most of the text or shuffling any of it.

A BPE tokenizer encodes each pre-token independently, so a text's token count is the sum over its pre-tokens. Their
encoded lengths are looked up in two tiers: a broadcast hash table of the corpus's frequent pre-tokens, then a cache
in each Python worker that persists across tasks. Only pre-tokens that miss both tiers are passed to the tokenizer.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from tokenizers import Tokenizer

from postlens.errors import InvalidInputError
from postlens.llm.arrays import (
    split_at_boundaries,
    hash_strings,
    is_one_of,
    row_sums,
    to_bytes,
)
from postlens.llm.tallies import frequent_strings
from postlens.llm.tasks import map_texts, share, sanitise_text

TABLE_SLOTS = 1 << 20
CACHE_SLOTS = 1 << 22

_PRINTABLE = bytes(range(0x21, 0x7F))
_LETTERS = bytes(filter(lambda byte: chr(byte).isalpha(), _PRINTABLE))
# Covers the leading UTF-8 byte of every Unicode whitespace character.
_MAY_BE_SPACE = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"
_PROBE_TEXT = "Don't stop, 12 naïve cafés!  Über\n\n  tabs\t   end. <|endoftext|>\nLast"


class LengthTable:
    """A direct-mapped hash table from 64-bit hashes to lengths below 255, using eight bytes per slot.

    The low bits of a hash select its slot, so its lowest byte is free to store the length plus one. On a
    collision the new entry evicts the old one, which only causes a later miss.
    """

    def __init__(self, n_slots: int) -> None:
        if n_slots < 256 or n_slots.bit_count() != 1:
            raise InvalidInputError(
                "The number of slots must be a power of two, at least 256."
            )
        self._slots = np.zeros(n_slots, np.int64)

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the stored length for each hash, or -1 on a miss."""
        entries = self._slots[hashes & len(self._slots) - 1]
        return np.where(entries >> 8 == hashes >> 8, entries & 255, 0) - 1

    def put(self, hashes: np.ndarray, lengths: np.ndarray) -> None:
        """Store lengths below 255. If several of ``hashes`` map to the same slot, keep the first."""
        hashes = hashes[lengths < 255]
        lengths = lengths[lengths < 255]
        slots, first_indices = np.unique(
            hashes & len(self._slots) - 1, return_index=True
        )
        self._slots[slots] = hashes[first_indices] & ~255 | lengths[first_indices] + 1


class TokenCounter:
    """Counts tokens using a ``tokenizers`` tokenizer, loaded from its JSON content, and the first-tier lookup table.

    The tokenizer must split on whitespace and punctuation, as word-level and byte-level BPE do.
    """

    def __init__(
        self,
        tokenizer_json: bytes,
        table_slots: int = TABLE_SLOTS,
        cache_slots: int = CACHE_SLOTS,
    ) -> None:
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._frequent = LengthTable(table_slots)
        self._n_frequent = table_slots // 4
        self._cache_slots = cache_slots
        probes = [
            _PROBE_TEXT,
            *split_pre_tokens(pa.array([_PROBE_TEXT]))[0].to_pylist(),
        ]
        full_text_ids, *pre_token_ids = (
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in probes
        )
        if sum(pre_token_ids, []) != full_text_ids:
            raise InvalidInputError(
                "The tokenizer's counts do not add up over pre-tokens."
            )

    def learn(self, docs: DataFrame, text_column: str = "text") -> "TokenCounter":
        """Populate the lookup table with the most frequent pre-tokens in ``docs``. Affects speed only, not counts."""
        broadcast = share(docs.sparkSession, self)
        frequent = frequent_strings(
            docs,
            text_column,
            lambda texts: split_pre_tokens(texts)[0],
            self._n_frequent,
        )
        lengths = map_texts(
            "string",
            lambda pre_tokens: pa.array(broadcast.value._encode(pre_tokens)),
            "bigint",
        )
        rows = frequent.withColumn("length", lengths).toArrow().sort_by("rank")
        if rows.num_rows:
            self._frequent.put(
                hash_strings(rows["string"].combine_chunks()).view(np.int64),
                rows["length"].to_numpy(),
            )
        return self

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        pre_tokens, offsets = split_pre_tokens(texts)
        hashes = hash_strings(pre_tokens).view(np.int64)
        lengths = self._frequent.get(hashes)
        misses = np.flatnonzero(lengths < 0)
        lengths[misses] = self._cache.get(hashes[misses])
        misses = misses[lengths[misses] < 0]
        unique_hashes, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        encoded_lengths = self._encode(pre_tokens.take(misses[first_indices]))
        self._cache.put(unique_hashes, encoded_lengths)
        lengths[misses] = encoded_lengths[inverse]
        return pa.array(row_sums(lengths, offsets))

    @cached_property
    def _cache(self) -> LengthTable:
        return LengthTable(self._cache_slots)

    def _encode(self, pre_tokens: pa.Array) -> np.ndarray:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in pre_tokens.to_pylist()
        )
        return np.fromiter(map(len, encodings), np.int64)


def split_pre_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a ragged array of pre-tokens, each including its leading whitespace.

    Splits only at guaranteed boundaries: a space before a word, a line feed after a visible character, and sentence
    punctuation after a letter. Anything the tokenizer would split further remains a single lookup key, so its own
    normaliser, pattern and special tokens handle all edge cases.
    """
    data, offsets = to_bytes(texts)
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_boundary = (next_bytes == ord(" ")) & ~np.roll(
        is_one_of(next_bytes, _MAY_BE_SPACE), -1
    )
    is_boundary[offsets[offsets >= 2] - 2] = (
        False  # Don't split at a text's last byte, since no word follows it.
    )
    is_boundary |= (next_bytes == ord("\n")) & is_one_of(prev_bytes, _PRINTABLE)
    is_boundary |= is_one_of(next_bytes, b".,;:!?") & is_one_of(prev_bytes, _LETTERS)
    return split_at_boundaries(data, offsets, is_boundary)


def count_tokens(
    docs: DataFrame,
    counter: TokenCounter,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``n_bytes`` and ``n_tokens`` of each row, without adding BOS, EOS or other special tokens.

    Null text is treated as empty. Each row is counted independently, even if its id is null or duplicated.
    """
    broadcast = share(docs.sparkSession, counter)
    return docs.select(
        id_column,
        octet_length(sanitise_text(text_column)).cast("bigint").alias("n_bytes"),
        map_texts(
            text_column, lambda texts: broadcast.value.count(texts), "bigint"
        ).alias("n_tokens"),
    )
