"""Pack token ids into training sequences in which every source has its part.

Sources are queues served by deficit round robin, one round for each sequence.
In a round every queue that isn't used up sends its part of the sequence's
tokens, cutting documents where its allowance ends; what is missing or left over
carries on to the next round.  A token's round follows from its distance from the
head of its queue, which every task can work out for itself once the queues'
lengths in all tasks are known.  Runs of rounds are then packed in parallel.  As
all rounds hold their sources in the same order, any stretch as long as a
sequence has every source's part, wherever it starts.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections import defaultdict
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktable.llm.words import map_batches, slices, text_bytes
from clicktable.session import staged
from clicktable.sources.tables import read_table

#: How the byte-level vocabulary's texts are split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space that doesn't directly lead a word; elsewhere tokens never cross a space's left edge.
LOOSE_SPACE = re.compile(r" (?=\s|$)")
#: White space that is too long for the fast encoder, which goes one level deeper for each character; only long texts can hold it.
LONG_SPACE = 50_000
MOST_CACHED = 200_000
#: Longer words are encoded each time, so that the cache stays small.
LONGEST_CACHED = 64
#: Queues send multiples of so many tokens, so that documents of rare sources aren't cut into single words.
UNIT = 16

_encoders: dict[bytes, "Encoder"] = {}


class Encoder(dict):
    """Token ids as bytes, for words with a space before them; looked up once per distinct word."""

    def __init__(self, tokenizer: str, ranks: bytes):
        import tiktoken

        table = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, ranks.splitlines())}
        self.plain = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.tokenizer, self.full = tokenizer, None
        self.special = [t["content"] for t in json.loads(tokenizer)["added_tokens"]]

    def ids(self, text: str) -> bytes:
        return np.array(self.plain.encode_ordinary(text), np.uint16).tobytes()

    def __missing__(self, word: str) -> bytes:
        found = self.ids(" " + word)
        if len(word) <= LONGEST_CACHED:
            self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        if any(s in text for s in self.special) or len(text) >= LONG_SPACE and re.search(rf"\s{{{LONG_SPACE}}}", text):
            if self.full is None:
                from tokenizers import Tokenizer

                self.full = Tokenizer.from_str(self.tokenizer)
            return np.array(self.full.encode(text, add_special_tokens=False).ids, np.uint16).tobytes()
        if LOOSE_SPACE.search(text):
            return self.ids(text)
        first, *words = text.split(" ")
        return self.ids(first) + b"".join(map(self.__getitem__, words))


def tokenize(tokenizer: str, ranks: bytes, end: int):
    """Token ids of each text with ``end`` behind them, and how many tokens of its source precede it in this task."""

    def apply(batches):
        files = blake2b(tokenizer.encode() + ranks).digest()
        if files not in _encoders:
            _encoders[files] = Encoder(tokenizer, ranks)
        encoder, sent, part = _encoders[files], defaultdict(int), TaskContext.get().partitionId()
        last = np.array([end], np.uint16).tobytes()
        for batch in slices(batches, "_text"):
            if len(encoder) > MOST_CACHED:
                encoder.clear()
            ids = [encoder.encode(t or "") + last for t in batch.column("_text").to_pylist()]
            before = []
            for source, tokens in zip(batch.column("_source").to_pylist(), ids):
                before.append(sent[source])
                sent[source] += len(tokens) // 2
            kept = {n: batch.column(n) for n in batch.schema.names if n != "_text"}
            yield pa.RecordBatch.from_pydict(kept | {
                "_part": pa.array(np.full(len(ids), part, np.int32)), "_before": pa.array(before, pa.int64()),
                "doc_tokens": pa.array([len(x) // 2 for x in ids], pa.int64()), "_ids": pa.array(ids, pa.binary()),
            })

    return apply


def timetable(allowances: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """When queues end, in turns of their allowances, and how many tokens all of them have sent by then.

    Queues that are left share the room of those that have ended.
    """
    order = np.argsort(tokens / allowances)
    ends, rates = (tokens / allowances)[order], np.cumsum(allowances[order][::-1])[::-1]
    sent = np.cumsum(np.diff(ends, prepend=0.0) * rates)
    new = np.diff(sent, prepend=0.0) >= 1  # not queues that end together but for rounding
    turns, sent = np.append(0.0, ends[new]), np.append(0.0, sent[new])
    # The last units are due a little after the end.
    rate = (sent[-1] - sent[-2]) / (turns[-1] - turns[-2]) if len(sent) > 1 else 1.0
    more = UNIT / allowances.min() + 1 if len(allowances) else 1.0
    return np.append(turns, turns[-1] + more), np.append(sent, sent[-1] + more * rate)


def deal(turns: np.ndarray, sent: np.ndarray, size: int):
    """Cut documents into the pieces that their queues send in each round."""

    def apply(batches):
        for batch in slices(batches, "_ids"):
            at, n, allowance, phase = (batch.column(c).to_numpy() for c in ("_at", "doc_tokens", "_allowance", "_phase"))
            first = at // UNIT
            units = (at + n - 1) // UNIT - first + 1
            doc = np.repeat(np.arange(len(at)), units)
            unit = first[doc] + np.arange(len(doc)) - np.repeat(np.cumsum(units) - units, units)
            due = (np.interp((unit + phase[doc]) * UNIT / allowance[doc], turns, sent) / size).astype(np.int64)
            new = np.flatnonzero((np.diff(doc, prepend=-1) != 0) | (np.diff(due, prepend=-1) != 0))
            doc, due = doc[new], due[new]
            start = np.maximum(unit[new] * UNIT - at[doc], 0)
            # Pieces follow each other as the documents do, so they are the same bytes with more places to cut.
            data, ends = text_bytes(batch.column("_ids"))
            cuts = np.append(ends[doc] + 2 * start, ends[-1])
            ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(doc), [None, pa.py_buffer(cuts), pa.py_buffer(data)])
            kept = {c: batch.column(c).take(pa.array(doc)) for c in ("_id", "_source", "doc_tokens")}
            yield pa.RecordBatch.from_pydict(kept | {"_at": at[doc] + start, "_start": start, "_round": due, "_ids": ids.cast(pa.binary())})

    return apply


def cut(lengths: list[int], room: int, size: int) -> list[tuple[int, int, int]]:
    """Cut documents laid end to end where sequences end: (document, start in it, length). ``room``: left in the first."""
    pieces = []
    for i, length in enumerate(lengths):
        start = 0
        while start < length:
            n = min(room, length - start)
            pieces.append((i, start, n))
            start, room = start + n, room - n or size
    return pieces


def fill(size: int):
    """Lay a task's pieces end to end in sequences of ``size``; the last is cut into powers of two, so nothing is padded."""

    def apply(batches):
        sequence, part = 0, TaskContext.get().partitionId()
        waiting: list[tuple] = []  # pieces of the open sequence: row of the document, start, ids

        def flush(names):
            rows, offset = [], 0
            for own, start, ids in waiting:
                rows.append((*own, start, len(ids), ids.astype("<u4").tobytes(), (part << 40) + sequence, offset))
                offset += len(ids)
            waiting.clear()
            return rows

        def table(rows, schema):
            columns = list(zip(*rows))
            fields = [*[schema.field(n) for n in names], *[pa.field(n, t) for n, t in ADDED]]
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], [f.name for f in fields])

        names, schema = [], None
        for batch in batches:
            schema = batch.schema
            names = [n for n in schema.names if n not in ("_start", "_ids")]
            owns = list(zip(*[batch.column(n).to_pylist() for n in names]))
            starts = batch.column("_start").to_pylist()
            ids = [np.frombuffer(x, np.uint16) for x in batch.column("_ids").to_pylist()]
            rows, held = [], sum(len(x[2]) for x in waiting)
            for i, start, n in cut([len(x) for x in ids], size - held, size):
                waiting.append((owns[i], starts[i] + start, ids[i][start : start + n].copy()))
                held += n
                if held == size:
                    rows += flush(names)
                    sequence, held = sequence + 1, 0
            if rows:
                yield table(rows, schema)
        rows, rest = [], waiting[:]
        waiting.clear()
        left = sum(len(x[2]) for x in rest)
        while left:
            power = 1 << (left.bit_length() - 1)
            need, left = power, left - power
            while need:
                own, start, ids = rest.pop(0)
                waiting.append((own, start, ids[:need]))
                if len(ids) > need:
                    rest.insert(0, (own, start + need, ids[need:]))
                need -= min(need, len(ids))
            rows += flush(names)
            sequence += 1
        if rows:
            yield table(rows, schema)

    return apply


#: What packing adds to each document's columns.
ADDED = [("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("sequence_id", pa.int64()), ("offset", pa.int64())]


def pack(docs: DataFrame, tokenizer_dir: str | None = None, size: int = 2048, end: int = 1, sequences: int = 64, proportions: dict[str, float] | None = None, id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Pieces of documents in sequences of ``size`` tokens: id, ``start``, ``length``, ``ids`` (little-endian 32-bit), ``doc_tokens``, ``sequence_id``, ``offset``.

    Every token lies in exactly one piece.  ``proportions`` gives sources' parts
    of each full sequence (sources not named weigh 1), by default their parts of
    all tokens, so that all queues end together.  ``sequences`` sequences in a
    row are filled by one task.  Null texts hold just the end token; null sources
    are a queue.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as b:
        encode = tokenize(a.read(), b.read(), end)
    name = F.when(F.col(source).isNull(), F.lit("-")).otherwise(F.concat(F.lit("+"), F.col(source).cast("string")))
    rows = docs.select(F.col(id).alias("_id"), name.alias("_source"), F.col(text).alias("_text"))
    kind = dict(rows.dtypes)["_id"]
    tokens = staged(map_batches(rows, encode, f"_id {kind}, _source string, _part int, _before long, doc_tokens long, _ids binary"), "tokens")

    earlier = Window.partitionBy("_source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    queues = tokens.groupBy("_source", "_part").agg(F.sum("doc_tokens").alias("_tokens"))
    weight = F.sum("_tokens").over(Window.partitionBy("_source")).cast("double")
    if proportions is not None:
        named = docs.sparkSession.createDataFrame([("+" + s, float(w)) for s, w in proportions.items()], "_source string, _weight double")
        queues = queues.join(F.broadcast(named), "_source", "left")
        weight = F.coalesce("_weight", F.lit(1.0))
    queues = queues.withColumn("_weight", weight).withColumn("_ahead", F.coalesce(F.sum("_tokens").over(earlier), F.lit(0)))
    sources = queues.groupBy("_source").agg(F.first("_weight").alias("weight"), F.sum("_tokens").alias("tokens")).select("weight", "tokens").toPandas()
    weights, least = float(sources["weight"].sum()) or 1.0, 1 / sequences
    allowance = F.greatest(F.lit(least), F.col("_weight") / F.lit(weights) * F.lit(float(size)))
    turns, sent = timetable(np.maximum(least, sources["weight"].to_numpy(float) / weights * size), sources["tokens"].to_numpy(float))
    # One row for each source in each task that read it.  Phases keep rare sources from sending all at once.
    phase = F.crc32(F.col("_source").cast("binary")) / F.lit(float(1 << 32))
    places = staged(queues.select("_source", "_part", "_ahead", allowance.alias("_allowance"), phase.alias("_phase")), "queues")
    at = (F.col("_ahead") + F.col("_before")).alias("_at")
    queued = tokens.join(F.broadcast(places), ["_source", "_part"]).select("_id", "_source", "doc_tokens", at, "_allowance", "_phase", "_ids")
    pieces = f"_id {kind}, _source string, doc_tokens long, _at long, _start long, _round long, _ids binary"
    dealt = map_batches(queued, deal(turns, sent, size), pieces).withColumn("_run", F.floor(F.col("_round") / sequences))
    dealt = dealt.repartition("_run").sortWithinPartitions("_round", "_source", "_at").select("_id", "doc_tokens", "_start", "_ids")
    packed = map_batches(dealt, fill(size), f"_id {kind}, doc_tokens long, start long, length long, ids binary, sequence_id long, offset long")
    return packed.withColumnRenamed("_id", id)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 2048 tokens, with a checksum of each piece's ids."""
    pieces = pack(read_table(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
