"""Utilities for passing text and small models to Python tasks, using slices to bound task memory."""

import os
import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from postlens.errors import MissingInputError

SLICE_BYTES = 1 << 20
TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few slices, unless the session already sets a limit. Does not affect results.

    By default a batch holds up to 64 MB, and the executor and each Python worker keep several copies of it.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, 4 * SLICE_BYTES)


def sanitise_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def row_key(id_column: str, text_column: str) -> Column:
    """Build a key that distinguishes documents even with null or duplicate ids. Keys sort by id, nulls last."""
    fields = {
        "lacks_id": isnull(id_column),
        "id": col(id_column),
        "text_hash": xxhash64(text_column),
    }
    return struct(*(field.alias(name) for name, field in fields.items()))


def slice_by_bytes(strings: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive row slices of at most ``max_bytes`` each, not counting each slice's first string."""
    slice_ids = (
        np.cumsum(pc.binary_length(strings).to_numpy(), dtype=np.int64) // max_bytes
    )
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(strings)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``column`` holds roughly ``max_bytes`` per batch."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch[column], max_bytes)
    )


def map_texts(
    text: Column | str,
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``function`` to slices of whole texts in an Arrow UDF. It must return one result per text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                function(texts[row_slice])
                for row_slice in slice_by_bytes(texts, max_bytes)
            ]
        )

    return arrow_udf(apply, result_type)(sanitise_text(text))


class _PickleByValue:
    """Wrapper that serialises an object together with its class definition and unpickles to that object."""

    def __init__(self, value: Any) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast an object of bounded size. Each Python worker unpickles it once and reuses it across tasks.

    Also calls ``use_small_batches`` to leave enough worker memory for the object.
    """
    use_small_batches(spark)
    return spark.sparkContext.broadcast(_PickleByValue(model))


def read_tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Read a vocabulary file from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable.

    Only the driver needs the file, because its content is shipped with the job.
    """
    path = Path(folder or os.environ.get(TOKENIZER_FOLDER_VARIABLE, "."), name)
    if not path.is_file():
        raise MissingInputError(
            f"No tokenizer at {path}. Pass its folder or set {TOKENIZER_FOLDER_VARIABLE}."
        )
    return path.read_bytes()
