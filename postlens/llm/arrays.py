"""NumPy views of Arrow strings and lists, for vectorised processing of text batches.

A ragged array is a flat array of values together with ``offsets``: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Translation table that lowercases A-Z, keeps a-z, digits and non-ASCII bytes, and maps everything else to 0.
_WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    return np.concatenate([np.zeros(1, np.int64), np.cumsum(lengths, dtype=np.int64)])


def positions_in_row(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each value within its row."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def row_indices(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the row index for each position in the flat array."""
    return np.searchsorted(offsets, positions, side="right") - 1


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    non_empty = offsets[1:] > offsets[:-1]
    sums = np.zeros(len(non_empty), values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def search_sorted_keys(
    sorted_keys: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up keys in a non-empty sorted array and return their indices and a mask of the keys found."""
    indices = np.minimum(np.searchsorted(sorted_keys, query_keys), len(sorted_keys) - 1)
    return indices, sorted_keys[indices] == query_keys


def to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow string or binary array without nulls to a ragged byte array."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Convert a ragged byte array to an Arrow array of type ``pa.string()`` or ``pa.binary()``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-byte translation table."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def is_one_of(data: np.ndarray, members: bytes) -> np.ndarray:
    """Return a mask of the bytes that are in ``members``."""
    return translate(data, bytes(byte in members for byte in range(256))).view(bool)


def split_at_boundaries(
    data: np.ndarray, offsets: np.ndarray, split_after: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a ragged string array. ``split_after`` marks string ends and covers all bytes but the last."""
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = split_after
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_bytes(data, boundaries, pa.string()), np.searchsorted(
        boundaries, offsets
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit integers."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading it in 8-byte chunks."""
    chunks = np.ndarray(
        len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )
    sizes = ends - starts
    hashes = (
        mix64(chunks[starts] & _BYTE_MASKS[np.minimum(sizes, 8)])
        + sizes.view(np.uint64) * _HASH_MULTIPLIER
    )
    long_spans = np.flatnonzero(sizes > 8)
    n_tail_chunks = (sizes[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, n_tail_chunks)
    byte_offsets = 8 * (positions_in_row(n_tail_chunks) + 1)
    tail_chunks = (
        chunks[starts[span_indices] + byte_offsets]
        & _BYTE_MASKS[np.minimum(sizes[span_indices] - byte_offsets, 8)]
    )
    hashes[long_spans] += row_sums(
        mix64(tail_chunks + byte_offsets.view(np.uint64) * _HASH_MULTIPLIER),
        lengths_to_offsets(n_tail_chunks),
    )
    return mix64(hashes)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string."""
    data, offsets = to_bytes(strings)
    return hash_spans(data, offsets[:-1], offsets[1:])


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the n-gram of ``size`` values starting at each position, zero-padding past the end."""
    ngrams = hashes.copy()
    for step in range(1, size):
        ngrams *= _HASH_MULTIPLIER
        ngrams[:-step] += hashes[step:]
    return mix64(ngrams)


class Words(NamedTuple):
    """Tokenised texts. A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenise texts. ``starts`` and ``ends`` index into ``data``; ``offsets`` groups the words by text."""
        data, text_offsets = to_bytes(texts)
        data = translate(data, _WORD_BYTES)
        is_word_byte = data != 0
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        return cls(
            data,
            starts,
            np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1,
            np.searchsorted(starts, text_offsets),
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def spelled(self, positions: np.ndarray) -> pa.Array:
        """Return the words at ``positions`` as strings."""
        word_and_gap_offsets = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return from_bytes(self.data, word_and_gap_offsets, pa.string()).take(
            2 * positions
        )
