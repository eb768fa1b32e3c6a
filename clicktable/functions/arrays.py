"""Array expressions for padded id lists, and columns from Arrow maps."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def pad_right(arr: Column, length: Column | int, fill: int = 0) -> Column:
    """Right-pad ``arr`` with ``fill`` up to ``length`` elements; never truncates."""
    n = F.lit(length) if isinstance(length, int) else length
    missing = F.greatest(n - F.size(arr), F.lit(0))
    return F.concat(arr, F.array_repeat(F.lit(fill).cast("bigint"), missing))


def truncate(arr: Column, length: int) -> Column:
    """First ``length`` elements of ``arr``."""
    return F.slice(arr, 1, length)


def map_columns(column: pa.MapArray, names: list[str]) -> dict[str, pa.Array]:
    """What each row's map has for each of ``names``, as one column each; null where it has nothing."""
    ends = column.offsets.to_numpy()
    keys, items = (x.slice(ends[0], ends[-1] - ends[0]) for x in (column.keys, column.items))
    name = pc.fill_null(pc.index_in(keys, value_set=pa.array(names, pa.string())), -1).to_numpy()
    row, own = np.repeat(np.arange(len(column)), np.diff(ends)), np.flatnonzero(name >= 0)
    at = np.full((len(names), len(column)), -1)
    at[name[own], row[own]] = own
    return {n: items.take(pa.array(x, mask=x < 0)) for n, x in zip(names, at)}


def packed(batch: pa.RecordBatch) -> bytes:
    """A batch as one compressed value, so that its rows cross a shuffle together."""
    found = pa.BufferOutputStream()
    with pa.ipc.new_stream(found, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(batch)
    return found.getvalue().to_pybytes()


def unpacked(column: pa.ChunkedArray) -> pa.RecordBatch:
    """The batch that :func:`packed` made a column's only value of."""
    with pa.ipc.open_stream(column.drop_null()[0].as_buffer()) as stream:
        return stream.read_next_batch()
