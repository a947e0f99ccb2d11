"""Packing of documents into training sequences without changing their order.

The token ids of successive documents form one stream, and dynamic programming
chooses where to cut it.  A cut is free at a document's end, costs a little at a
sentence's end and more inside a sentence, and a sequence costs its padding: none if
its length is a power of two, else what it lacks of the full window.  The best way to
reach a cut within one window is the minimum of a monotone queue, so the work grows
with the number of places to cut, not with the window.

Each task packs the documents it reads, in their order, in stretches of about
``STRETCH`` ids; nothing is shuffled, and no stretch depends on another.

Defined cases: a null or empty text is its end id alone.  A document longer than a
window, or than a stretch, is cut like any other.  An empty table gives no pieces.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.llm.frames import table, texts_of
from eventloom.llm.tokens import byte_letters, default_tokenizer, shared_encoder

STRETCH = 1 << 19
SEQUENCE, SENTENCE, INSIDE = 1, 2, 24  # cost of a sequence, and of a cut at a sentence's end and elsewhere, in padding ids
STEP = 32  # ids between cuts inside a sentence


def places_to_cut(stream: np.ndarray, doc_ends: np.ndarray, sentence_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions where the stream may be cut, its start and end included, and what each cut costs."""
    sentences = np.flatnonzero(sentence_end[stream]) + 1
    places = np.union1d(np.union1d(doc_ends, sentences), [0])
    inside = np.arange(STEP, stream.size, STEP)
    after = np.searchsorted(places, inside)
    inside = inside[places[after] - places[after - 1] > 2 * STEP]  # only in long sentences
    cost = {INSIDE: inside, SENTENCE: sentences, 0: doc_ends}
    every = np.union1d(places, inside)
    costs = np.zeros(every.size, dtype=np.int64)
    for c, own in cost.items():
        costs[np.searchsorted(every, own)] = c
    return every, costs


def best_cuts(places: np.ndarray, costs: np.ndarray, window: int) -> list[int]:
    """Positions of the cuts with the least padding and cutting cost, first and last place included."""
    into, out_of = [], []  # sequences whose length is a smaller power of two
    length = 1
    while length < window:
        start = np.searchsorted(places, places - length)
        hit = np.flatnonzero(places[start] == places - length)
        into.append(hit)
        out_of.append(start[hit])
        length *= 2
    order = np.argsort(np.concatenate(into), kind="stable")
    exact_to, exact_from = np.concatenate(into)[order].tolist() + [-1], np.concatenate(out_of)[order].tolist()
    at, price = places.tolist(), costs.tolist()
    total, came_from = [0] * len(at), [0] * len(at)
    queue = deque([(0, 0, 0)])  # total + position, position, index; the totals rise
    exact = 0
    for j in range(1, len(at)):
        here = at[j]
        while queue[0][1] < here - window:
            queue.popleft()
        best, source = queue[0][0] + window - here, queue[0][2]
        while exact_to[exact] == j:
            i = exact_from[exact]
            if total[i] < best:
                best, source = total[i], i
            exact += 1
        total[j] = best = best + price[j] + SEQUENCE
        came_from[j] = source
        reach = best + here
        while queue and queue[-1][0] >= reach:
            queue.pop()
        queue.append((reach, here, j))
    cuts, j = [at[-1]], len(at) - 1
    while j:
        j = came_from[j]
        cuts.append(at[j])
    return cuts[::-1]


PIECES = pa.schema([("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())])


def pack(docs: DataFrame, tokenizer: str, window: int = 1024, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each piece of a document in a sequence; ``ids`` holds its ids as little-endian 32-bit numbers."""
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = shared_encoder(tokenizer)
        names = (encode.tokenizer.id_to_token(i) or "" for i in range(encode.size))
        marks = (".", "!", "?", byte_letters()[ord("\n")])
        sentence_end = np.array([n[-1:] in marks for n in names])
        sequence = TaskContext.get().partitionId() << 33
        ids: list = []
        parts: list[np.ndarray] = []

        def cut(kind: pa.DataType) -> pa.RecordBatch:
            nonlocal sequence
            stream, sizes = np.concatenate(parts), np.array([p.size for p in parts])
            ends = np.cumsum(sizes)
            cuts = np.array(best_cuts(*places_to_cut(stream, ends, sentence_end), window))
            starts = np.union1d(cuts, ends)[:-1]
            lengths = np.diff(np.r_[starts, stream.size])
            doc, own = np.searchsorted(ends, starts, side="right"), np.searchsorted(cuts, starts, side="right") - 1
            raw = stream.astype("<u4")
            pieces = [raw[a : a + n].tobytes() for a, n in zip(starts.tolist(), lengths.tolist())]
            columns = [starts - (ends - sizes)[doc], lengths, [zlib.crc32(p) for p in pieces], sizes[doc], own + sequence, starts - cuts[own], pieces]
            sequence += cuts.size - 1
            owner = pa.array(ids, kind).take(pa.array(doc))
            ids.clear()
            parts.clear()
            return pa.RecordBatch.from_arrays([owner, *(pa.array(c, f.type) for c, f in zip(columns, PIECES))], ["doc_id", *PIECES.names])

        held = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), texts_of(batch["text"])):
                ids.append(doc_id)
                parts.append(np.append(encode(text), encode.kind(end_id)))
                held += parts[-1].size
                if held >= STRETCH:
                    yield cut(batch["doc_id"].type)
                    held = 0
            last = batch["doc_id"].type
        if parts:
            yield cut(last)

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary")


def packed_documents(spark, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of at most 1024 ids."""
    return pack(table(spark, tables_dir, "documents"), default_tokenizer()).drop("ids")


def pack_documents(spark, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: the training sequences' pieces, with their ids."""
    return pack(docs, default_tokenizer())
