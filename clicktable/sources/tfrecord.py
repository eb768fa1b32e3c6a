"""TFRecord files of ``Example`` messages as a Spark data source.

Format of one record::

    uint64 length (little endian) | uint32 masked CRC-32C of the length bytes
    payload (length bytes)        | uint32 masked CRC-32C of the payload

Reading: one input partition per file, or several for a large file that was
written here: records can't be found from the middle of a file, so where some of
them start is noted in ``<folder>.index``, beside the folder.  Each task verifies both checksums of every record, decodes only the requested
features and yields Arrow batches.  A record cut short or with a bad
checksum fails the read, naming the file.

Writing: rows become framed records before they are dealt over files, so that each
crosses a shuffle as one binary value.  Each task writes its partition to a temporary file in a staging
folder beside the target; only the driver-side commit moves the files of successful tasks into
the target under their final names (``part-00000.tfrecords`` ...), so task
retries and speculative attempts leave no duplicate or partial shards.

Paths may be mounted folders or URIs that :mod:`clicktable.sources.files` opens.
"""

from __future__ import annotations

import json
import struct
import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from clicktable.sources import examples
from clicktable.sources import files as storage
from clicktable.sources.crc32c import crc32c_many, mask

FORMAT = "clicktable_tfrecord"
SUFFIX = ".tfrecords"
BATCH = 4096
#: A larger file is read by several tasks, about so many bytes each.
SPAN = 64 << 20

_HEADER = struct.Struct("<QI")
_FOOTER = struct.Struct("<I")


class RecordError(IOError):
    """A record file is truncated or fails its checksum."""


# --------------------------------------------------------------------------
# framing


def frame_records(payloads: list[bytes]) -> bytes:
    """Frame payloads as TFRecord bytes (length, masked CRCs, payload)."""
    if not payloads:
        return b""
    lengths = [struct.pack("<Q", len(p)) for p in payloads]
    len_crc = mask(crc32c_many(lengths))
    data_crc = mask(crc32c_many(payloads))
    parts = []
    for ln, lc, p, dc in zip(lengths, len_crc, payloads, data_crc):
        parts += [ln, struct.pack("<I", int(lc)), p, struct.pack("<I", int(dc))]
    return b"".join(parts)


def framed_batches(batches):
    """Arrow function that makes one framed ``Example`` of each row."""
    for whole in batches:
        for low in range(0, whole.num_rows, BATCH):
            payloads = examples.encode(whole.slice(low, BATCH)).to_pylist()
            sizes = np.fromiter(map(len, payloads), np.int64, len(payloads)) + _HEADER.size + _FOOTER.size
            records = examples.binary(np.frombuffer(frame_records(payloads), np.uint8), sizes)
            yield pa.RecordBatch.from_pydict({"record": records.cast(pa.binary())})


def shard_name(path: str) -> str:
    """A record file's folder and name, the same wherever the folder lies."""
    return "/".join(path.split("/")[-2:])


def index_path(path: str) -> str:
    """Where it is noted how a record file can be read in parts."""
    folder, _, name = path.rpartition("/")
    return f"{folder}.index/{name}.json"


def file_parts(paths: list[str]) -> list[_FilePart]:
    """The parts of all files; a file without notes, or changed since, is one part."""
    noted = {f"{folder}/{name}" for folder in {index_path(p).rsplit("/", 1)[0] for p in paths} for name in storage.names(folder)}
    parts = []
    for path in paths:
        starts, end = [[0, 0]], None
        if index_path(path) in noted:
            notes = json.loads(storage.read_text(index_path(path)))
            system, at = storage.locate(path)
            if system.get_file_info(at).size == notes["size"]:
                starts, end = notes["starts"], notes["size"]
        ends = [start for start, _ in starts[1:]] + [end]
        parts += [_FilePart(path, start, end, first) for (start, first), end in zip(starts, ends)]
    return parts


def iter_record_batches(path: str, batch: int = BATCH, start: int = 0, end: int | None = None, index: int = 0):
    """Yield lists of verified payloads from one record file, or from its bytes ``start`` to ``end``, where record ``index`` is the first."""
    system, at = storage.locate(path)
    size = system.get_file_info(at).size
    with system.open_input_file(at) as file, pa.BufferedInputStream(file.get_stream(start, (size if end is None else end) - start), 1 << 20) as fh:
        while True:
            heads, payloads, stored = [], [], []
            while len(payloads) < batch:
                head = fh.read(_HEADER.size)
                if not head:
                    break
                if len(head) < _HEADER.size:
                    raise RecordError(f"{path}: record {index} is truncated in its header")
                length, len_crc = _HEADER.unpack(head)
                if length > size:
                    raise RecordError(f"{path}: record {index} has a corrupt length")
                body = fh.read(length + _FOOTER.size)
                if len(body) < length + _FOOTER.size:
                    raise RecordError(f"{path}: record {index} is truncated")
                heads.append((head[:8], len_crc))
                payloads.append(body[:length])
                stored.append(_FOOTER.unpack(body[length:])[0])
                index += 1
            if not payloads:
                return
            got_len = mask(crc32c_many([h for h, _ in heads]))
            want_len = np.fromiter((c for _, c in heads), dtype=np.uint32, count=len(heads))
            got_data = mask(crc32c_many(payloads))
            want_data = np.asarray(stored, dtype=np.uint32)
            bad = np.nonzero((got_len != want_len) | (got_data != want_data))[0]
            if len(bad):
                first = index - len(payloads) + int(bad[0])
                raise RecordError(f"{path}: record {first} fails its checksum")
            yield payloads
            if len(payloads) < batch:
                return


# --------------------------------------------------------------------------
# Example <-> column values


def _feature_value(feature, dtype, name: str, path: str, missing: str):
    """Python value of one requested feature from a parsed ``Feature`` (or None)."""
    if isinstance(dtype, ArrayType):
        if feature is None:
            return []
        et = dtype.elementType
        kind = feature.WhichOneof("kind")
        if isinstance(et, (LongType, IntegerType)):
            return list(feature.int64_list.value) if kind == "int64_list" else []
        if isinstance(et, (FloatType, DoubleType)):
            return list(feature.float_list.value) if kind == "float_list" else []
        if isinstance(et, StringType):
            return [b.decode("utf-8") for b in feature.bytes_list.value] if kind == "bytes_list" else []
        if isinstance(et, BinaryType):
            return list(feature.bytes_list.value) if kind == "bytes_list" else []
        raise TypeError(f"unsupported list type for {name}: {et}")
    values = None
    if feature is not None:
        kind = feature.WhichOneof("kind")
        if isinstance(dtype, (LongType, IntegerType)) and kind == "int64_list":
            values = feature.int64_list.value
        elif isinstance(dtype, (FloatType, DoubleType)) and kind == "float_list":
            values = feature.float_list.value
        elif isinstance(dtype, (StringType, BinaryType)) and kind == "bytes_list":
            values = feature.bytes_list.value
    if not values:
        if missing == "error":
            raise ValueError(f"{path}: a record lacks the required feature {name!r}")
        return None
    v = values[0]
    return v.decode("utf-8") if isinstance(dtype, StringType) else v


def _columns(payloads: list[bytes], fields: list[StructField], path: str, missing: str) -> dict[str, pa.Array | list]:
    """The requested features of some records, message by message where they are built in different ways."""
    from clicktable.sources.example_proto import Example

    try:
        return examples.decode(payloads, {f.name: f.dataType for f in fields})
    except (ValueError, IndexError):
        cols = {f.name: [] for f in fields}
    for p in payloads:
        fmap = Example.FromString(p).features.feature
        for f in fields:
            feat = fmap[f.name] if f.name in fmap else None
            cols[f.name].append(_feature_value(feat, f.dataType, f.name, path, missing))
    return cols


def _arrow_type(dtype):
    return {
        LongType: pa.int64(),
        IntegerType: pa.int32(),
        FloatType: pa.float32(),
        DoubleType: pa.float64(),
        StringType: pa.string(),
        BinaryType: pa.binary(),
    }.get(type(dtype)) or pa.list_(_arrow_type(dtype.elementType))


@dataclass
class _FilePart(InputPartition):
    """Bytes ``start`` to ``end`` (None: the file's end) of a file, and the place of their first record in it."""

    path: str
    start: int = 0
    end: int | None = None
    first: int = 0


class _Reader(DataSourceReader):
    def __init__(self, options: dict, schema: StructType):
        self.options = options
        self.schema = schema

    def partitions(self):
        return file_parts(storage.find(self.options["path"], SUFFIX)) or [_FilePart("")]

    def read(self, partition):
        path = partition.path
        if not path:
            return
        file_col = self.options.get("fileColumn")
        pos_col = self.options.get("posColumn")
        missing = self.options.get("missing", "error")
        fields = [f for f in self.schema.fields if f.name not in (file_col, pos_col)]
        arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in self.schema.fields])
        pos = partition.first
        for payloads in iter_record_batches(path, start=partition.start, end=partition.end, index=pos):
            cols = _columns(payloads, fields, path, missing)
            n = len(payloads)
            if file_col:
                cols[file_col] = [shard_name(path)] * n
            if pos_col:
                cols[pos_col] = list(range(pos, pos + n))
            pos += n
            yield pa.RecordBatch.from_pydict({f.name: cols[f.name] for f in self.schema.fields}, schema=arrow_schema)


@dataclass
class _Written(WriterCommitMessage):
    partition: int
    temp_path: str
    size: int
    starts: list[tuple[int, int]]


class _Writer(DataSourceArrowWriter):
    def __init__(self, options: dict, overwrite: bool):
        self.target = options["path"].rstrip("/")
        self.staging = options["stagingDir"]
        self.overwrite = overwrite
        self.tag = options.get("nameTag", "")
        self.span = int(options["span"])

    def write(self, iterator):
        from pyspark import TaskContext

        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx else 0
        temp = f"{self.staging}/part-{part:05d}-{uuid.uuid4().hex}{SUFFIX}.tmp"
        size, count, starts = 0, 0, [(0, 0)]
        system, at = storage.locate(temp)
        with system.open_output_stream(at, compression=None) as fh:
            for batch in iterator:
                framed, _ = examples.parts(batch.column("record").cast(pa.large_binary()))
                if size - starts[-1][0] >= self.span:
                    starts.append((size, count))
                fh.write(framed)
                size, count = size + len(framed), count + batch.num_rows
        return _Written(part, temp, size, starts)

    def commit(self, messages):
        storage.make_folder(self.target)
        done = sorted((m for m in messages if m is not None), key=lambda m: m.partition)
        noted = storage.names(f"{self.target}.index")
        for m in done:
            path = f"{self.target}/part-{m.partition:05d}{self.tag}{SUFFIX}"
            storage.move(m.temp_path, path)
            if len(m.starts) > 1 or index_path(path).rpartition("/")[2] in noted:
                storage.write_text(index_path(path), json.dumps({"size": m.size, "starts": m.starts}))
        self.abort(messages)

    def abort(self, messages):
        """Remove the staging folder, which this write made."""
        system, at = storage.locate(self.staging)
        system.delete_dir(at)


class TFRecordDataSource(DataSource):
    """``spark.read.format(FORMAT)`` / ``df.write.format(FORMAT)`` for Example records."""

    @classmethod
    def name(cls):
        return FORMAT

    def schema(self):
        raise ValueError("reading record files needs an explicit schema")

    def reader(self, schema: StructType):
        return _Reader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool):
        return _Writer(self.options, overwrite)


def register(spark: SparkSession) -> None:
    """Register the record format with this session (idempotent)."""
    from clicktable.session import ship_package

    ship_package(spark)
    spark.dataSource.register(TFRecordDataSource)


def read_tfrecords(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_column: str | None = None,
    pos_column: str | None = None,
    missing: str = "error",
) -> DataFrame:
    """Read record files (a folder, a file, or a folder and a name pattern) into the requested typed columns.

    ``file_column`` / ``pos_column`` add each record's folder and file name and 0-based
    place in that file.  A requested scalar absent from a record fails the
    read (``missing='error'``) or gives null (``missing='null'``); an absent
    list is empty.
    """
    register(spark)
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if file_column and file_column not in schema.names:
        schema = schema.add(file_column, StringType())
    if pos_column and pos_column not in schema.names:
        schema = schema.add(pos_column, LongType())
    reader = spark.read.format(FORMAT).schema(schema).option("path", path).option("missing", missing)
    if file_column:
        reader = reader.option("fileColumn", file_column)
    if pos_column:
        reader = reader.option("posColumn", pos_column)
    return reader.load()


def check_target(path: str, mode: str) -> None:
    """Fail, before any work is done, if ``path`` holds files and ``mode`` doesn't allow for them."""
    if mode not in ("overwrite", "append") and storage.names(path):
        raise FileExistsError(f"{path} already exists")


def write_tfrecords(df: DataFrame, path: str, mode: str = "error", files: int | None = None, span: int = SPAN) -> None:
    """Write one ``Example`` per row; one file per partition, named at commit.

    ``files`` spreads the rows over that many files.  Those above ``span`` bytes can
    be read by several tasks.  ``mode='error'`` refuses an
    existing non-empty target.  ``'overwrite'`` replaces the files of the same
    names; if others would be left over, the new files get a folder of their own,
    which then takes the old one's place.  The old folder stays beside it, as
    ``<path>.old-...``, because this write didn't make it.
    """
    spark = df.sparkSession
    register(spark)
    check_target(path, mode)
    path, tag = path.rstrip("/"), uuid.uuid4().hex[:12]
    left_over = set(storage.names(path)) - {f"part-{i:05d}{SUFFIX}" for i in range(files or 0)}
    target = f"{path}.new-{tag}" if left_over and mode == "overwrite" else path
    records = df.mapInArrow(framed_batches, "record binary")
    if files:
        records = records.repartition(files)
    # On the target's file system, so that the commit only renames.
    staging = f"{path}.staging-{tag}"
    storage.make_folder(staging)
    writer = records.write.format(FORMAT).option("path", target).option("stagingDir", staging).option("span", span)
    if mode == "append":
        # appended files carry the run's tag so they never replace earlier ones
        writer = writer.option("nameTag", f"-{tag}")
    writer.mode("overwrite" if mode == "overwrite" else "append").save()
    if target != path:
        for end in ("", ".index"):
            if storage.names(path + end):
                storage.move(path + end, f"{path}.old-{tag}{end}")
            if storage.names(target + end):
                storage.move(target + end, path + end)
