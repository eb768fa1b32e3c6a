"""Arrow columns to and from ``Example`` messages, a whole batch at once.

A message is nested fields, each a tag, a length and its content, so a batch is
written by wrapping binary columns in one another.  It is read feature by
feature, as long as all its records list the same features in the same order,
which is how :func:`encode` writes rows without nulls.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.types import ArrayType, BinaryType, DataType, FloatType, LongType, StringType

#: Tag of a message's first, second and third field, if its content has a length.
FIRST, SECOND, THIRD = b"\x0a", b"\x12", b"\x1a"


def binary(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """The bytes ``data`` cut into values of these lengths."""
    ends = np.append(0, np.cumsum(lengths, dtype=np.int64))
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))])


def parts(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a large binary column without nulls, and where each value starts, with the end added."""
    ends = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    return data, ends - ends[0]


# ---------------------------------------------------------------- writing


def varints(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers in seven bits a byte, lowest first, and how many bytes each takes."""
    rest = numbers.astype(np.int64).view(np.uint64)
    if rest.max(initial=0) < 128:
        return rest.astype(np.uint8), np.ones(len(rest), np.int64)
    width = max(1, -(-int(rest.max(initial=0)).bit_length() // 7))
    cells, sizes = np.empty((len(rest), width), np.uint8), np.ones(len(rest), np.int64)
    for k in range(width):
        cells[:, k] = rest & np.uint64(127)
        rest = rest >> np.uint64(7)
        more = rest > 0
        cells[:, k] |= more.astype(np.uint8) << 7
        sizes += more
    return cells[np.arange(width) < sizes[:, None]], sizes


def field(tag: bytes, *contents: pa.Array | pa.Scalar) -> pa.Array:
    """Each content as a field, put together from one or more columns; null stays null."""
    sizes = reduce(pc.add, map(pc.binary_length, contents))
    lengths = binary(*varints(pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False)))
    return pc.binary_join_element_wise(pa.scalar(tag, pa.large_binary()), lengths, *contents, pa.scalar(b"", pa.large_binary()))


def by_distinct(values: pa.Array, make) -> pa.Array:
    """What ``make`` gives for each value, worked out once for those that recur; null gives null."""
    found = values.dictionary_encode()
    return make(found.dictionary).take(found.indices)


def joined(values: pa.Array, ends: np.ndarray) -> pa.Array:
    """Neighbouring binary values put together, up to each of ``ends``; null values add nothing."""
    data, at = parts(pc.fill_null(values, b""))
    return binary(data, np.diff(at[ends]))


def features(values: pa.Array, ends: np.ndarray) -> pa.Array:
    """One ``Feature`` for each list of values; ``ends`` says where the lists start, with the end added."""
    kept = np.append(0, np.cumsum(values.is_valid().to_numpy(zero_copy_only=False)))[ends]
    values, kind = values.drop_null(), values.type
    if pa.types.is_integer(kind) or pa.types.is_boolean(kind):
        data, sizes = varints(values.cast(pa.int64()).to_numpy(zero_copy_only=False))
        tag, content = THIRD, binary(data, np.diff(np.append(0, np.cumsum(sizes))[kept]))
    elif pa.types.is_floating(kind):
        data = values.cast(pa.float32(), safe=False).to_numpy(zero_copy_only=False)
        tag, content = SECOND, binary(data.view(np.uint8), np.diff(kept) * 4)
    else:
        return field(FIRST, joined(field(FIRST, values.cast(pa.large_binary())), kept))
    packed = pc.if_else(pc.equal(pc.binary_length(content), 0), pa.scalar(b"", pa.large_binary()), field(FIRST, content))
    return field(tag, packed)


def entries(keys: pa.Array | pa.Scalar, column: pa.Array) -> pa.Array:
    """Key and ``Feature`` of each value or list of values; null gives null."""
    if pa.types.is_list(column.type) or pa.types.is_large_list(column.type):
        sizes = pc.fill_null(column.value_lengths(), 0).to_numpy(zero_copy_only=False)
        made = features(column.flatten(), np.append(0, np.cumsum(sizes)))
        made = field(SECOND, pc.if_else(column.is_valid(), made, pa.scalar(None, pa.large_binary())))
    else:
        made = by_distinct(column, lambda values: field(SECOND, features(values, np.arange(len(values) + 1))))
    return field(FIRST, keys, made)


def encode(batch: pa.RecordBatch) -> pa.Array:
    """One ``Example`` for each row: a feature for each column, or for each key of a map; nulls give none."""
    found = []
    for name, column in zip(batch.schema.names, batch.columns):
        if pa.types.is_map(column.type):
            ends = column.offsets.to_numpy()
            keys, items = (x.slice(ends[0], ends[-1] - ends[0]) for x in (column.keys, column.items))
            found.append(joined(entries(by_distinct(keys, lambda names: field(FIRST, names.cast(pa.large_binary()))), items), ends - ends[0]))
        else:
            key = field(FIRST, pa.array([name.encode()], pa.large_binary()))[0]
            found.append(pc.fill_null(entries(key, column), b""))
    content = pc.binary_join_element_wise(*found, pa.scalar(b"", pa.large_binary()))
    return pc.if_else(pc.equal(pc.binary_length(content), 0), content, field(FIRST, content))


# ---------------------------------------------------------------- reading


class Irregular(ValueError):
    """Records that can't be read feature by feature."""


def check(regular: np.ndarray) -> None:
    if not np.all(regular):
        raise Irregular


def cut(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The bytes from each start on, one after the other."""
    before = np.cumsum(lengths) - lengths
    return data[np.repeat(starts - before, lengths) + np.arange(lengths.sum())]


def content(data: np.ndarray, at: np.ndarray, tag: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the contents of the fields at ``at`` start and end."""
    check(data[at] == tag[0])
    length, shift, more = np.zeros(len(at), np.int64), 0, np.ones(len(at), bool)
    while more.any():
        if shift > 28:
            raise Irregular
        at = at + more
        byte = data[at].astype(np.int64)
        length += np.where(more, (byte & 127) << shift, 0)
        more, shift = more & (byte > 127), shift + 7
    return at + 1, at + 1 + length


def numbers(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The varints between each start and end, and how many there are."""
    found = cut(data, starts, ends - starts)
    last = np.flatnonzero(found < 128)
    first = np.append(0, last[:-1] + 1)[: len(last)]
    values, sizes = np.zeros(len(last), np.uint64), last - first + 1
    check(sizes <= 10)
    for k in range(sizes.max(initial=0)):
        own = sizes > k
        values[own] |= (found[first[own] + k] & np.uint8(127)).astype(np.uint64) << np.uint64(7 * k)
    return values.view(np.int64), np.diff(np.searchsorted(last, np.append(0, np.cumsum(ends - starts))))


def values(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, kind: DataType) -> pa.Array:
    """One column of the ``Feature`` messages between each start and end."""
    single, kind = not isinstance(kind, ArrayType), getattr(kind, "elementType", kind)
    tag = {LongType: THIRD, FloatType: SECOND, StringType: FIRST, BinaryType: FIRST}.get(type(kind))
    if not tag or tag == FIRST and not single:
        raise Irregular
    starts, found = content(data, starts, tag)
    check(found == ends)
    full = starts < ends
    check(full | (not single))
    begin, found = starts.copy(), starts.copy()
    begin[full], found[full] = content(data, starts[full], FIRST)
    check(found == ends)
    if tag == FIRST:
        return binary(cut(data, begin, ends - begin), ends - begin).cast(pa.string() if isinstance(kind, StringType) else pa.binary())
    if tag == THIRD:
        items, sizes = numbers(data, begin, ends)
    else:
        items, sizes = cut(data, begin, ends - begin).view("<f4"), (ends - begin) // 4
    first = np.append(0, np.cumsum(sizes))
    if single:
        return pa.array(items[first[:-1]])
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(items))


def decode(payloads: list[bytes], wanted: dict[str, DataType]) -> dict[str, pa.Array]:
    """Columns of the ``wanted`` features; :class:`Irregular` if a record lacks one or is built otherwise than the first."""
    data = np.frombuffer(b"".join(payloads) + bytes(16), np.uint8)
    stops = np.cumsum(np.fromiter(map(len, payloads), np.int64, len(payloads)))
    at, ends = content(data, np.append(0, stops[:-1]), FIRST)
    check(ends == stops)
    found = {}
    while at[0] < ends[0]:
        start, at = content(data, at, FIRST)
        check(at <= ends)
        own, stop = content(data, start, FIRST)
        key = data[own[0] : stop[0]]
        check(stop - own == len(key))
        for k, byte in enumerate(key):
            check(data[own + k] == byte)
        name = key.tobytes().decode()
        if name in found:
            raise Irregular
        if name in wanted:
            start, stop = content(data, stop, SECOND)
            check(stop == at)
            found[name] = values(data, start, stop, wanted[name])
    check(at == ends)
    if len(found) < len(wanted):
        raise Irregular
    return found
