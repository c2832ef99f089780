"""Array helpers for tasks that process Arrow batches of text."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Process text in slices of this size so that task memory does not depend on Spark's batch size.
SLICE_BYTES = 2 * 1024 * 1024
# Per-row overhead added to the text size, which bounds the number of rows in a slice.
ROW_OVERHEAD_BYTES = 256

# Translation tables for ``split_words``. Both lowercase A-Z; the second also maps non-alphanumeric ASCII to spaces.
LOWERCASE_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)
ALPHANUMERIC_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in LOWERCASE_TABLE
)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into contiguous slices whose total weight, excluding the last element, is at most ``limit``."""
    offsets = np.cumsum(weights) - weights
    starts = np.flatnonzero(np.diff(offsets // limit, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(weights)]))


def slice_by_bytes(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch on row boundaries into slices of about ``limit`` bytes."""
    for row_slice in slice_by_weight(byte_lengths(texts) + ROW_OVERHEAD_BYTES, limit):
        yield row_slice
        # Arrow's allocator would otherwise retain the freed memory, even while the worker is idle.
        pa.default_memory_pool().release_unused()


def map_texts(
    func: Callable[[pa.Array], np.ndarray | pa.Array], return_type: str, text: Column
) -> Column:
    """Apply ``func`` to size-bounded slices of a text column as an Arrow UDF, producing one value per row."""

    def apply_to_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [pa.array(func(texts[row_slice])) for row_slice in slice_by_bytes(texts)]
        )

    return F.arrow_udf(apply_to_batch, return_type)(text.cast("string"))


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value, or 0 for null."""
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def split_words(
    texts: pa.Array, translation_table: bytes | None = None
) -> tuple[pa.Array, np.ndarray]:
    """Apply a byte translation table and split on ASCII whitespace. Null texts produce no words.

    Returns all words in order, along with the source row index of each word.
    """
    contiguous = pa.concat_arrays([texts.fill_null("").cast(pa.string())])
    _, offsets, data = contiguous.buffers()
    translated = pa.py_buffer(data.to_pybytes().translate(translation_table))
    word_lists = pc.ascii_split_whitespace(
        pa.Array.from_buffers(pa.string(), len(texts), [None, offsets, translated])
    )
    words = word_lists.flatten()
    non_empty = byte_lengths(words) > 0
    return (
        words.filter(non_empty),
        pc.list_parent_indices(word_lists).to_numpy()[non_empty],
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across processes."""
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words))


def join_bytes(values: pa.Array, separator: bytes = b"") -> bytes:
    """Concatenate all string or binary values in an array, delimited by ``separator``."""
    list_array = pa.ListArray.from_arrays([0, len(values)], values.cast(pa.binary()))
    return pc.binary_join(list_array, separator)[0].as_py()


def pack_int32_arrays(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split ``values`` by ``lengths`` and pack each chunk as a binary value of little-endian 32-bit integers."""
    offsets = np.concatenate([[0], 4 * np.cumsum(lengths)]).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.astype("<u4"))]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand counts into parent indices and offsets within each parent: [2, 1] gives [0, 0, 1] and [0, 1, 0]."""
    parent_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - (np.cumsum(counts) - counts)[parent_indices],
    )


def sorted_unique(keys: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Much faster than ``np.unique`` for millions of integers."""
    keys = np.sort(keys)
    return np.concatenate([keys[:1], keys[1:][keys[1:] != keys[:-1]]])
