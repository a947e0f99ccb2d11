"""Removal of repeated text with suffix arrays.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts anywhere else,
in the same document or another.  All equal strings of that length hold the same
smallest hash of a ``GRAM``-byte piece, so documents are cut into segments whose
strings share that hash, and the hash decides in which shard a segment is sorted: no
repeat is split between shards, and segments whose hash occurs once need no sorting.

A shard's suffix array is built by Larsson-Sadakane refinement: suffixes are ordered by
their first bytes, and groups that still tie are ordered by the ranks of the suffixes
behind them, twice as far in each round.  Common prefixes of neighbours follow in text
order as in Kasai's algorithm: where the neighbour of the next suffix is the next
suffix of the neighbour, the prefix is one byte shorter; the others are compared.

Equal segments, such as those of exact copies, are sorted once and counted.  A hash with
more text than a shard holds is sorted in several shards; their sorted strings, as
64-bit hashes, are cut at common bounds by binary search, and slices of one range meet.

Defined cases: null texts count as empty; texts shorter than ``LENGTH`` bytes stay
whole; equal rows are documents of their own, so their text goes from all of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.llm.frames import map_batches, table
from eventloom.llm.sketch import bit_map
from eventloom.session import materialize

LENGTH, GRAM = 400, 40
SHARD = 1 << 22  # bytes sorted at once
RANGES = 64  # slices of a shard's sorted strings
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def string_hashes(raw: np.ndarray, size: int) -> np.ndarray:
    """Hash of every string of ``size`` bytes, from sums over prefixes."""
    with np.errstate(over="ignore"):
        powers = np.full(raw.size + 1, BASE)
        powers[0] = 1
        powers = np.multiply.accumulate(powers)
        back = np.full(raw.size - size + 1, INVERSE)
        back[0] = 1
        back = np.multiply.accumulate(back)
        sums = np.r_[np.uint64(0), np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * powers[:-1])]
        found = (sums[size:] - sums[:-size]) * back
        found ^= found >> np.uint64(31)
        found *= np.uint64(0xBF58476D1CE4E5B9)
        return found ^ found >> np.uint64(29)


def segments(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shared hash, first start and last start of the strings of each segment."""
    if raw.size < LENGTH:
        return (np.zeros(0, dtype=np.int64),) * 3
    return segments_of(string_hashes(raw, GRAM))


def segments_of(least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same, from the hashes of all pieces."""
    reach, width = 1, LENGTH - GRAM + 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    return least[first].view(np.int64), first, np.r_[first[1:], least.size] - 1


def occurrences(raw: np.ndarray) -> np.ndarray:
    """Hash of each segment, twice where its piece lies in the segment several times (as in text with a period)."""
    if raw.size < LENGTH:
        return np.zeros(0, dtype=np.int64)
    pieces = string_hashes(raw, GRAM)
    keys, first, last = segments_of(pieces)
    pieces, reach = pieces.view(np.int64), LENGTH - GRAM + 1
    again = [np.count_nonzero(pieces[a : b + reach] == k) > 1 for k, a, b in zip(keys.tolist(), first.tolist(), last.tolist())]
    return np.r_[keys, keys[again]]


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes in the order of their first ``depth`` bytes or more."""
    padded = np.r_[text, np.zeros(8, dtype=np.uint8)].astype(np.uint64)
    key = np.zeros(text.size, dtype=np.uint64)
    for i in range(7):
        key = key << np.uint64(9) | padded[i : i + text.size] + (np.arange(i, text.size + i) < text.size)
    order = np.argsort(key, kind="stable")
    new = np.r_[True, key[order[1:]] != key[order[:-1]]]
    rank = np.empty(text.size + 1, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(text.size), 0))
    rank[-1] = -1
    open_ = np.flatnonzero(~(new & np.r_[new[1:], True]))
    sorted_to = 7
    while open_.size and sorted_to < depth:
        own = order[open_]
        key = rank[own] * np.int64(text.size + 1) + rank[np.minimum(own + sorted_to, text.size)] + 1
        by = np.argsort(key, kind="stable")
        own, key = own[by], key[by]
        order[open_] = own
        new = np.r_[True, key[1:] != key[:-1]]
        rank[own] = open_[np.maximum.accumulate(np.where(new, np.arange(own.size), 0))]
        open_ = open_[~(new & np.r_[new[1:], True])]
        sorted_to *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Length of the prefix that each suffix in the order shares with the one before it."""
    before = np.empty(text.size, dtype=np.int64)
    before[order[0]] = -1
    before[order[1:]] = order[:-1]
    compared = np.flatnonzero(np.r_[True, (before[1:] != before[:-1] + 1) | (before[:-1] < 0)])
    compared = compared[before[compared] >= 0]
    padded = np.r_[text, np.zeros(8, dtype=np.uint8)]
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)
    length = np.zeros(text.size, dtype=np.int64)
    left, at = compared, np.zeros(compared.size, dtype=np.int64)
    while left.size:
        a, b = left + at, before[left] + at
        inside = np.minimum(text.size - np.maximum(a, b), 8)
        same = words[np.minimum(a, text.size)] == words[np.minimum(b, text.size)]
        more = np.minimum(np.where(same.all(axis=1), 8, same.argmin(axis=1)), inside)
        length[left] += more
        going = more == 8
        left, at = left[going], at[going] + 8
    # Between compared suffixes the prefix shrinks by a byte at each step.
    end = np.zeros(text.size, dtype=np.int64)
    end[compared] = compared + length[compared]
    last = np.maximum.accumulate(np.where(np.isin(np.arange(text.size), compared, assume_unique=True), np.arange(text.size), 0))
    length = np.maximum(end[last] - np.arange(text.size), 0)
    length[order[0]] = 0
    return length[order]


def repeated_starts(parts: list[bytes]) -> list[np.ndarray]:
    """For each part, the starts of strings of LENGTH bytes that start anywhere else in the parts too."""
    text = np.frombuffer(b"".join(parts), dtype=np.uint8)
    ends = np.cumsum([len(p) for p in parts])
    order = suffix_array(text, LENGTH)
    group = np.cumsum(common_prefixes(text, order) < LENGTH)
    valid = ends[np.searchsorted(ends, order, side="right")] - order >= LENGTH  # strings that end within their part
    many = np.bincount(group[valid], minlength=int(group[-1]) + 1) > 1
    flags = np.zeros(text.size, dtype=bool)
    flags[order[valid & many[group]]] = True
    return [np.flatnonzero(f) for f in np.split(flags, ends[:-1])]


def spans(starts: np.ndarray) -> bytes:
    """First and last byte (exclusive) of each run that strings with these starts cover."""
    new = np.flatnonzero(np.r_[True, np.diff(starts) > LENGTH])
    return np.stack([starts[new], starts[np.r_[new[1:], starts.size] - 1] + LENGTH], axis=1).astype("<i8").tobytes()


FOUND = "key long, digest long, spans binary, slice int, strings binary"


def _rows(rows: list[dict]) -> pa.RecordBatch:
    kinds = [("key", pa.int64()), ("digest", pa.int64()), ("spans", pa.binary()), ("slice", pa.int32()), ("strings", pa.binary())]
    return pa.RecordBatch.from_pylist(rows, pa.schema(kinds))


def _sort_shards(shard: int):
    """Over distinct segments sorted by key: spans of repeated text, and slices of sorted strings where a key fills several shards."""

    def whole(rows: list[dict]) -> pa.RecordBatch:
        found = repeated_starts([r["bytes"] for r in rows])
        return _rows([{"key": r["key"], "digest": r["digest"], "spans": spans(s)} for r, s in zip(rows, found) if s.size])

    def slices(rows: list[dict]) -> pa.RecordBatch:
        hashes = [string_hashes(np.frombuffer(r["bytes"], dtype=np.uint8), LENGTH) for r in rows]
        owner = np.repeat(np.array([r["digest"] for r in rows]), [h.size for h in hashes])
        start = np.concatenate([np.arange(h.size) for h in hashes])
        every = np.concatenate(hashes)
        by = np.argsort(every, kind="stable")
        cuts = np.searchsorted(every[by], np.arange(1, RANGES, dtype=np.uint64) << np.uint64(58))
        data = np.stack([every.view(np.int64), owner, start], axis=1)[by]
        return _rows([{"key": rows[0]["key"], "slice": i, "strings": part.tobytes()} for i, part in enumerate(np.split(data, cuts)) if len(part)])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        held_size = 0
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, same_key in groupby(rows, key=itemgetter("key")):
            own: list[dict] = []
            size, large = 0, False
            for row in same_key:
                if row["n"] > 1:  # equal segments: all of their strings are repeated
                    yield _rows([{"key": row["key"], "digest": row["digest"], "spans": spans(np.arange(len(row["bytes"]) - LENGTH + 1))}])
                own.append(row)
                size += len(row["bytes"])
                if size >= shard:
                    yield slices(own)
                    own, size, large = [], 0, True
            if large:
                if own:
                    yield slices(own)
                continue
            if all(row["n"] > 1 for row in own):
                continue  # nothing is left to find
            held += own
            held_size += size
            if held_size >= shard:
                yield whole(held)
                held, held_size = [], 0
        if held:
            yield whole(held)

    return run


def _merge(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Strings that occur several times among the sorted slices of one key and range."""
    out = []
    for key, parts in zip(batch["key"].to_pylist(), batch["parts"].to_pylist()):
        data = np.concatenate([np.frombuffer(p, dtype=np.int64).reshape(-1, 3) for p in parts])
        data = data[np.argsort(data[:, 0], kind="stable")]
        same = data[1:, 0] == data[:-1, 0]
        data = data[np.r_[same, False] | np.r_[False, same]]
        data = data[np.lexsort((data[:, 2], data[:, 1]))]
        digests, first = np.unique(data[:, 1], return_index=True)
        out += [{"key": key, "digest": d, "spans": spans(own[:, 2])} for d, own in zip(digests.tolist(), np.split(data, first[1:])) if len(own)]
    return _rows(out)


def repeated_spans(rows: DataFrame, shard: int = SHARD) -> DataFrame:
    """Spans of repeated bytes (``spans``, a list of packed pairs) for each ``row`` of ``raw`` bytes that has any."""

    def keys(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [occurrences(np.frombuffer(t, dtype=np.uint8)) for t in batch["raw"].to_pylist()]
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(found))], ["key"])

    counted = map_batches(rows.select("raw"), keys, "key long").groupBy("key").count().where("count > 1")
    shared = bit_map(materialize(counted.select("key"), "repeated-hashes"))

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns: list[list] = [[], [], [], [], []]
        for row, raw in zip(batch["row"].to_pylist(), batch["raw"].to_pylist()):
            key, first, last = segments(np.frombuffer(raw, dtype=np.uint8))
            for i in np.flatnonzero(shared.holds(key)).tolist() if key.size else []:
                own = raw[first[i] : last[i] + LENGTH]
                for column, value in zip(columns, (int(key[i]), xxhash.xxh3_64_intdigest(own) - (1 << 63), row, int(first[i]), own)):
                    column.append(value)
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["key", "digest", "row", "first", "bytes"])

    cuts = materialize(map_batches(rows, cut, "key long, digest long, row long, first long, bytes binary"), "segments")
    distinct = cuts.groupBy("key", "digest").agg(F.first("bytes").alias("bytes"), F.count("*").alias("n"))
    sorted_ = materialize(distinct.repartition("key").sortWithinPartitions("key", "digest").mapInArrow(_sort_shards(shard), FOUND), "sorted-segments")
    slices = sorted_.where("slice is not null").groupBy("key", "slice").agg(F.collect_list("strings").alias("parts"))
    found = sorted_.where("slice is null").union(map_batches(slices.select("key", "parts"), _merge, FOUND)).select("key", "digest", "spans")
    placed = cuts.select("key", "digest", "row", "first").join(found, ["key", "digest"])
    return placed.groupBy("row").agg(F.collect_set(F.struct("first", "spans")).alias("spans"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shard: int = SHARD) -> DataFrame:
    """What is left of every document (``kept``, bytes), with counts of bytes, removed bytes and removed runs."""
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("raw")).withColumn("row", F.xxhash64("doc_id", "raw"))
    found = repeated_spans(rows.select("row", "raw"), shard)

    def remove(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = []
        for raw, parts in zip(batch["raw"].to_pylist(), batch["spans"].to_pylist()):
            edges = np.zeros(len(raw) + 1, dtype=np.int32)
            for part in parts or []:
                for low, high in (np.frombuffer(part["spans"], dtype="<i8").reshape(-1, 2) + part["first"]).tolist():
                    edges[low] += 1
                    edges[high] -= 1
            gone = np.cumsum(edges[:-1]) > 0
            runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            out.append((len(raw), int(gone.sum()), runs, np.frombuffer(raw, dtype=np.uint8)[~gone].tobytes() if runs else raw))
        columns = [pa.array(c, k) for c, k in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
        return pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return map_batches(rows.join(found, "row", "left"), remove, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark, tables_dir: str) -> DataFrame:
    """What removing repeated text leaves of every document, as a digest."""
    out = remove_repeats(table(spark, tables_dir, "documents"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
