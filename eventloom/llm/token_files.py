"""Token-id files coded with a static range asymmetric numeral system (rANS).

A table of token frequencies, counted over all documents, is shared by all blocks.
A block holds whole documents and is coded on its own: successive ids go to up to
``LANES`` coders in turn, which write to one stream of 32-bit words, so numpy advances
all lanes at once.  Every ``CHECKPOINT`` steps the lanes' states and the place in the
stream are kept, and decoding may begin at any of them.  Blocks carry a checksum.

A folder of token files holds three Parquet tables, which Spark can write to any
store and whose tasks may be repeated: ``frequencies``, ``blocks`` (the coded ids) and
``raw`` (the plain ids from which the table was counted; ``write`` works from it).

Documents lie in ascending order of their ids; those that share an id in the order of
their texts, and those without one first.  Null texts count as empty and consist of
the end id alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm.frames import map_batches, table, texts_of
from eventloom.llm.tokens import default_tokenizer, shared_encoder
from eventloom.session import work_dir

SCALE = 20  # frequencies add up to two to this power
LANES, CHECKPOINT = 1024, 256
BLOCK = 1 << 20  # ids in a block, exceeded by at most one document
LOW = np.uint64(1 << 31)


def frequencies(counts: np.ndarray) -> np.ndarray:
    """Whole frequencies that add up to 2**SCALE, at least one for every token that occurs."""
    used = np.flatnonzero(counts)
    out = np.zeros(counts.size, dtype=np.int64)
    if not used.size:
        return out
    out[used] = np.maximum(1, counts[used] * ((1 << SCALE) - used.size) // counts.sum())
    rest = (1 << SCALE) - int(out.sum())
    while rest:  # the largest take what rounding left over, or give what it took
        order = used[np.argsort(-out[used], kind="stable")]
        step = order[: abs(rest)] if rest > 0 else order[out[order] > 1][: abs(rest)]
        out[step] += np.sign(rest)
        rest -= np.sign(rest) * step.size
    return out


class Coder:
    """Encoder and decoder for one frequency table."""

    def __init__(self, table: np.ndarray) -> None:
        self.size = table.astype(np.uint64)
        self.start = np.cumsum(table).astype(np.uint64) - self.size
        self.symbol = np.repeat(np.arange(table.size), table).astype(np.uint32)

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """The word stream, and the checkpoints: for each the place in the stream and the lanes' states."""
        lanes = min(LANES, ids.size)
        state = np.full(lanes, LOW)
        words: list[np.ndarray] = []
        marks: list[tuple[int, np.ndarray]] = []
        written = 0
        for step in range(-(-ids.size // lanes) - 1, -1, -1):
            own = ids[step * lanes : (step + 1) * lanes]
            size, x = self.size[own], state[: own.size]
            full = x >= size << np.uint64(63 - SCALE)
            words.append((x[full] & np.uint64(0xFFFFFFFF)).astype("<u4"))
            written += words[-1].size
            x = np.where(full, x >> np.uint64(32), x)
            high = x // size
            state[: own.size] = (high << np.uint64(SCALE)) + (x - high * size) + self.start[own]
            if step % CHECKPOINT == 0:
                marks.append((written, state.copy()))
        places = [np.r_[np.uint64(written - w), s] for w, s in reversed(marks)]
        return b"".join(w.tobytes() for w in reversed(words)), np.concatenate(places).astype("<u8").tobytes()

    def decode(self, stream: bytes, checkpoints: bytes, n: int, part: int | None = None) -> np.ndarray:
        """All ids of a block of ``n``, or those from one checkpoint to the next."""
        lanes = min(LANES, n)
        words = np.frombuffer(stream, dtype="<u4").astype(np.uint64)
        marks = np.frombuffer(checkpoints, dtype="<u8").reshape(-1, lanes + 1)
        first, last = (0, len(marks)) if part is None else (part, part + 1)
        at, state = int(marks[first, 0]), marks[first, 1:].astype(np.uint64)
        begin, end = first * CHECKPOINT * lanes, min(last * CHECKPOINT * lanes, n)
        out = np.empty(end - begin, dtype=np.uint32)
        for low in range(0, out.size, lanes):
            x = state[: min(lanes, out.size - low)]
            slot = x & np.uint64((1 << SCALE) - 1)
            found = self.symbol[slot]
            out[low : low + x.size] = found
            x = self.size[found] * (x >> np.uint64(SCALE)) + slot - self.start[found]
            short = np.flatnonzero(x < LOW)
            x[short] = x[short] << np.uint64(32) | words[at : at + short.size]
            at += short.size
            state[: x.size] = x
        return out


def _squeeze(ids: np.ndarray) -> bytes:
    """Plain ids for the table in between: bytes of equal rank together, compressed."""
    return pa.compress(ids.view(np.uint8).reshape(-1, ids.itemsize).T.tobytes(), "zstd", asbytes=True)


def _unsqueeze(data: bytes, n: int, width: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, n * width, "zstd", asbytes=True), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(width, -1).T).view(f"<u{width}").ravel()


def write(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the ids of every document, each followed by ``end_id``, to a new folder of token files."""
    spark = docs.sparkSession
    kind = docs.schema[id_col].dataType.simpleString()
    head = f"part int, block int, ahead long, n long, doc_ids array<{kind}>, sizes array<int>"

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, block = shared_encoder(tokenizer), TaskContext.get().partitionId(), 0
        ahead = 0  # ids of the part before the block
        ids: list = []
        parts: list[np.ndarray] = []

        def flush(kind: pa.DataType) -> pa.RecordBatch:
            stream = np.concatenate(parts)
            row = [[part], [block], [ahead], [stream.size], pa.array([ids], pa.list_(kind)), [[p.size for p in parts]], [_squeeze(stream)], [stream.itemsize]]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), None, pa.list_(pa.int32()), pa.binary(), pa.int32()]
            return pa.RecordBatch.from_arrays([c if t is None else pa.array(c, t) for c, t in zip(row, types)], ["part", "block", "ahead", "n", "doc_ids", "sizes", "ids", "width"])

        held = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), texts_of(batch["text"])):
                ids.append(doc_id)
                parts.append(np.append(encode(text), encode.kind(end_id)))
                held += parts[-1].size
                if held >= BLOCK:
                    yield flush(batch["doc_id"].type)
                    ids, parts, ahead, held, block = [], [], ahead + held, 0, block + 1
            last = batch["doc_id"].type
        if parts:
            yield flush(last)

    ordered = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(tokenize, f"{head}, ids binary, width int").write.parquet(f"{folder}/raw")
    raw = spark.read.parquet(f"{folder}/raw")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for data, n, width in zip(*(batch[c].to_pylist() for c in ("ids", "n", "width"))):
                new = np.bincount(_unsqueeze(data, n, width), minlength=total.size)
                new[: total.size] += total
                total = new
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["token", "n"])

    # One row for each token of the vocabulary at most.
    counted = raw.select("ids", "n", "width").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(max(counted["token"].to_pylist(), default=-1) + 1, dtype=np.int64)
    counts[counted["token"].to_numpy()] = counted["n"].to_numpy()
    shares = frequencies(counts)
    spark.createDataFrame([(i, int(f)) for i, f in enumerate(shares) if f], "token int, frequency int").coalesce(1).write.parquet(f"{folder}/frequencies")

    def code(batch: pa.RecordBatch) -> pa.RecordBatch:
        coder = Coder(shares)
        out = []
        for data, n, width in zip(*(batch[c].to_pylist() for c in ("ids", "n", "width"))):
            stream, checkpoints = coder.encode(_unsqueeze(data, n, width))
            out.append((stream, checkpoints, zlib.crc32(checkpoints, zlib.crc32(stream))))
        streams, marks, sums = zip(*out)
        return pa.RecordBatch.from_arrays([*(batch[c] for c in names), pa.array(streams, pa.binary()), pa.array(marks, pa.binary()), pa.array(sums, pa.int64())], [*names, "stream", "checkpoints", "crc32"])

    names = ["part", "block", "ahead", "n", "doc_ids", "sizes"]
    map_batches(raw, code, f"{head}, stream binary, checkpoints binary, crc32 long").write.parquet(f"{folder}/blocks")


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder of token files: id, ids of all documents before it, and its own ids (``ids``, 32-bit)."""
    table = spark.read.parquet(f"{folder}/frequencies").toArrow()
    shares = np.zeros(max(table["token"].to_pylist(), default=-1) + 1, dtype=np.int64)
    shares[table["token"].to_numpy()] = table["frequency"].to_numpy()
    blocks = spark.read.parquet(f"{folder}/blocks")
    sizes = blocks.groupBy("part").agg(F.sum("n").alias("n")).orderBy("part").toArrow()
    before = dict(zip(sizes["part"].to_pylist(), (np.cumsum(sizes["n"].to_numpy()) - sizes["n"].to_numpy()).tolist()))
    offsets = spark.createDataFrame(list(before.items()), "part int, before long")
    blocks = blocks.join(F.broadcast(offsets), "part").withColumn("first", F.col("before") + F.col("ahead"))  # one row for each part
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(shares)
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch[c][i].as_py() for c in ("first", "n", "sizes", "stream", "checkpoints", "crc32", "part", "block")}
                if zlib.crc32(row["checkpoints"], zlib.crc32(row["stream"])) != row["crc32"]:
                    raise ValueError(f"block {row['block']} of part {row['part']} is damaged")
                ids = coder.decode(row["stream"], row["checkpoints"], row["n"]).astype("<u4")
                ends = np.cumsum(row["sizes"])
                begins = ends - row["sizes"]
                each = [ids[a:b].tobytes() for a, b in zip(begins.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays([batch["doc_ids"][i].values, pa.array(begins + row["first"]), pa.array(each, pa.binary())], ["doc_id", "start", "ids"])

    return blocks.mapInArrow(decode, f"doc_id {kind}, start long, ids binary")


def coded_documents(spark, tables_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and describe each document's ids."""
    folder = work_dir(spark, "token-files")
    write(table(spark, tables_dir, "documents"), default_tokenizer(), folder)
    return read(spark, folder).select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
