"""Words of many texts at once, as 64-bit numbers in numpy arrays.

A word is a run of bytes other than the six ASCII white-space characters, with
A-Z lower-cased.  Its number depends on its bytes alone, so all tasks agree on
it, and no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clicktable.session import ship_package

WORD = r"[^\x20\x09-\x0D]+"
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWERED = np.arange(256, dtype=np.uint64) + np.uint64(1)
LOWERED[65:91] += np.uint64(32)
#: An odd multiplier and its inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
CHUNK = 1 << 20

_powers: dict[int, np.ndarray] = {}


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def powers(base: int, length: int) -> np.ndarray:
    """base^0, base^1, ... modulo 2^64, at least ``length`` of them."""
    if base not in _powers or len(_powers[base]) < length:
        steps = np.full(max(length, CHUNK + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an Arrow string or binary array, and where each text starts, with the end added."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def chunk_end(data: np.ndarray, at: np.ndarray, high: int) -> int:
    """The first white space or start of a text from ``high`` on."""
    text = int(at[np.searchsorted(at, high)])
    while high < text:
        near = np.flatnonzero(IS_SPACE[data[high : min(high + 4096, text)]])
        if len(near):
            return high + int(near[0])
        high += 4096
    return text


def word_numbers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of every word in order, a 12-bit number of its last three bytes, and where each text's words start.

    Texts are read in chunks cut at white space or between texts, so memory
    stays bounded by the chunk, or by the longest single word.
    """
    data, at = text_bytes(texts)
    numbers, tails, begins = [], [], []
    low = 0
    while low < len(data):
        high = chunk_end(data, at, min(low + CHUNK, len(data)))
        part = data[low:high]
        word = ~IS_SPACE[part]
        new = np.zeros(len(part) + 1, bool)
        new[at[np.searchsorted(at, low) : np.searchsorted(at, high)] - low] = True
        new[[0, -1]] = True
        first = word.copy()
        first[1:] &= ~word[:-1] | new[1:-1]
        last = word.copy()
        last[:-1] &= ~word[1:] | new[1:-1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last)
        if len(starts):
            value = LOWERED[part] * word
            sums = np.add.reduceat(value * powers(BASE, len(part))[: len(part)], starts)
            numbers.append(mix(sums * powers(INVERSE, len(part))[starts]))
            tail = value[ends]
            for back in (1, 2):
                tail = tail * np.uint64(257) + value[np.maximum(ends - back, 0)] * (ends - back >= starts)
            tails.append(mix(tail) & np.uint64(4095))
            begins.append(starts + low)
        low = high
    if not numbers:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    return np.concatenate(numbers), np.concatenate(tails), np.searchsorted(np.concatenate(begins), at)


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``most`` bytes of ``column``, or a single row."""
    for batch in batches:
        column_at = batch.schema.get_field_index(column)
        sizes = np.cumsum(np.diff(text_bytes(batch.column(column_at))[1]))
        low = 0
        while low < batch.num_rows:
            before = sizes[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(sizes, before + most, side="right")))
            yield batch.slice(low, high - low)
            low = high


def map_batches(df: DataFrame, function: Callable, schema: str | StructType) -> DataFrame:
    """``mapInArrow`` with this package made available on the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def summed(pairs: Iterator[np.ndarray], most: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Count equal numbers over many arrays before they leave the task; memory stays near ``most`` entries."""
    keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for more in pairs:
        found, n = np.unique(more, return_counts=True)
        keys, counts = np.concatenate([keys, found]), np.concatenate([counts, n])
        if len(keys) > 2 * most:
            keys, back = np.unique(keys, return_inverse=True)
            counts = np.bincount(back, counts).astype(np.int64)
            if len(keys) > most:
                yield keys, counts
                keys, counts = keys[:0], counts[:0]
    if len(keys):
        keys, back = np.unique(keys, return_inverse=True)
        yield keys, np.bincount(back, counts).astype(np.int64)
