"""Near-duplicates by SimHash fingerprints within a few differing bits.

A text's 64-bit fingerprint takes each bit by majority over the XXH64 hashes of
its word shingles.  Equal fingerprints are brought together first, so groups of
exact copies cost one row.  Fingerprints within the radius agree on some of six
parts of their bits (with four differing bits, on two parts at least), so every
pair of parts deals them out once, and each link is found in one of the buckets.

Inside a block of buckets fingerprints are stored as vertical bit planes: one
word holds the same bit of 64 neighbours.  Comparing the planes with themselves,
shifted by a lag, adds up the distances of all pairs at that lag in carry-save
counters, and the lag is abandoned as soon as every pair is beyond the radius.
Pairs already linked are skipped and finished buckets leave the block, so a dense
group costs a few lags and yields fewer links than members.  A bucket too large
for one block is cut into several, and every pair of its blocks is compared in a
task of its own.

Defined cases: a text without words, null included, has fingerprint zero, which
is linked like any other; rows that share an id are one document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.llm.components import connected
from eventloom.llm.frames import map_batches, table, texts_of
from eventloom.session import materialize

BLOCK = 1 << 15  # fingerprints compared at once
PARTS = 6


def fingerprint(text: str, shingle: int) -> int:
    """SimHash of the shingles of a text, lower-cased in A-Z, as a signed 64-bit number."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(42)), dtype=np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > hashes.size).view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id and fingerprint (``fp``, a long) of every document."""
    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")),
        lambda b: pa.RecordBatch.from_arrays([b["doc_id"], pa.array([fingerprint(t, shingle) for t in texts_of(b["text"])], pa.int64())], ["doc_id", "fp"]),
        f"doc_id {kind}, fp long",
    )


def planes_of(fps: np.ndarray) -> np.ndarray:
    """64 bit planes; bit i of a plane belongs to the i-th fingerprint, with an empty word at the end."""
    words = -(-fps.size // 64)
    bits = np.zeros((words * 64, 64), dtype=np.uint8)
    bits[: fps.size] = np.unpackbits(fps.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1)
    return np.pad(np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8"), ((0, 0), (0, 1)))


def within(differences: Iterable[np.ndarray], open_: np.ndarray, radius: int) -> np.ndarray:
    """Of the open pairs (one bit each), those with at most ``radius`` differences; one array of bits comes per plane."""
    counters = [np.zeros_like(open_) for _ in range(radius.bit_length())]
    for n, carry in enumerate(differences, 1):
        for i, counter in enumerate(counters):  # add one bit to each pair's count
            counters[i], carry = counter ^ carry, counter & carry
        open_ &= ~carry  # counts past the last counter are beyond the radius
        if n % 4 == 0:
            over, equal = np.zeros_like(open_), ~np.zeros_like(open_)
            for i in reversed(range(len(counters))):
                if radius >> i & 1:
                    equal &= counters[i]
                else:
                    over |= equal & counters[i]
                    equal &= ~counters[i]
            open_ &= ~over
            if not open_.any():
                break
    return open_


def packed(flags: np.ndarray, words: int) -> np.ndarray:
    """Flags along the last axis as bits of ``words`` 64-bit words."""
    bits = np.packbits(flags, axis=-1, bitorder="little")
    return np.pad(bits, [(0, 0)] * (flags.ndim - 1) + [(0, 8 * words - bits.shape[-1])]).view("<u8")


def at_lag(planes: np.ndarray, lag: int, wanted: np.ndarray, radius: int) -> np.ndarray:
    """Wanted positions i whose fingerprint is within the radius of the one at i + lag."""
    skip, shift = lag // 64, np.uint64(lag % 64)
    size = planes.shape[1] - 1 - skip

    def differences() -> Iterator[np.ndarray]:
        for plane in planes:
            other = plane[skip : skip + size]
            if shift:
                other = other >> shift | plane[skip + 1 : skip + 1 + size] << (np.uint64(64) - shift)
            yield plane[:size] ^ other

    return np.flatnonzero(np.unpackbits(within(differences(), packed(wanted, size), radius).view(np.uint8), bitorder="little"))


def linked(buckets: np.ndarray, fps: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of a bucket which are within the radius, directly or through others.

    ``buckets`` is sorted.  No link is given between fingerprints that others join already.
    """
    start = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]]) if fps.size else np.zeros(0, dtype=np.int64)
    sizes = np.diff(np.r_[start, fps.size])
    first, last = np.repeat(start, sizes), np.repeat(start + sizes, sizes)
    group = np.arange(fps.size)
    links: list[tuple[int, int]] = []

    def join(a: int, b: int) -> None:
        low, high = sorted((group[a], group[b]))
        if low != high:
            links.append((a, b))
            own = group[first[a] : last[a]]
            own[own == high] = low

    planes = planes_of(fps)
    for lag in range(1, min(64, sizes.max(initial=1) - 1) + 1):
        wanted = (first[:-lag] == first[lag:]) & (group[:-lag] != group[lag:])
        if wanted.any():
            for i in at_lag(planes, lag, wanted, radius).tolist():
                join(i, i + lag)
    for low, size in zip(start[sizes > 65].tolist(), sizes[sizes > 65].tolist()):  # pairs further apart: 64 rows against all
        own, columns = group[low : low + size], planes_of(fps[low : low + size])[:, :-1]
        for row in range(0, size, 64):
            wanted = own[row : row + 64, None] != own[None, :]
            if not wanted.any():
                continue
            signs = np.unpackbits(fps[low + row : low + row + 64].astype("<i8").view(np.uint8).reshape(-1, 8), axis=1).astype(np.uint64) * ~np.uint64(0)
            near = within((columns[i] ^ signs[: wanted.shape[0], i, None] for i in range(64)), packed(wanted, columns.shape[1]), radius)
            for i in np.flatnonzero(near.any(axis=1)).tolist():
                found = np.flatnonzero(np.unpackbits(near[i].view(np.uint8), bitorder="little"))
                for j in found[np.unique(own[found], return_index=True)[1]].tolist():  # one link to each group
                    join(low + row + i, low + j)
    ends = np.array(links, dtype=np.int64).reshape(-1, 2)
    return fps[ends[:, 0]], fps[ends[:, 1]]


LINKS = "a long, b long, pair int, part long, block int, fps binary"


def _link_rows(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    none = [pa.nulls(a.size, kind) for kind in (pa.int32(), pa.int64(), pa.int32(), pa.binary())]
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), *none], ["a", "b", "pair", "part", "block", "fps"])


def _in_buckets(radius: int, block: int):
    """Over rows sorted by bucket: links of the buckets that fit one block, and the blocks of larger ones."""

    def cut(key: tuple[int, int], number: int, fps: np.ndarray) -> pa.RecordBatch:
        row = {"a": None, "b": None, "pair": key[0], "part": key[1], "block": number, "fps": fps.tobytes()}
        return pa.RecordBatch.from_pylist([row], _link_rows(np.zeros(0, np.int64), np.zeros(0, np.int64)).schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, number = np.zeros((3, 0), dtype=np.int64), 0  # number: blocks of the first bucket that are out already
        for batch in batches:
            held = np.hstack([held, np.stack([batch[c].to_numpy().astype(np.int64) for c in ("pair", "part", "fp")])])
            while held.shape[1] >= block:
                new = np.flatnonzero((held[:2, 1:] != held[:2, :-1]).any(axis=0)) + 1
                if not new.size or number:  # one bucket fills the block, or goes on from the last
                    end = min(int(new[0]) if new.size else held.shape[1], block)
                    yield cut(tuple(held[:2, 0].tolist()), number, held[2, :end])
                    number = 0 if new.size and end == new[0] else number + 1
                else:
                    end = int(new[-1])
                    yield _link_rows(*linked(np.searchsorted(new, np.arange(end), side="right"), held[2, :end], radius))
                held = held[:, end:]
        if number and held.shape[1]:
            new = np.flatnonzero((held[:2, 1:] != held[:2, :-1]).any(axis=0)) + 1
            end = int(new[0]) if new.size else held.shape[1]
            yield cut(tuple(held[:2, 0].tolist()), number, held[2, :end])
            held = held[:, end:]
        if held.shape[1]:
            new = np.flatnonzero((held[:2, 1:] != held[:2, :-1]).any(axis=0)) + 1
            yield _link_rows(*linked(np.searchsorted(new, np.arange(held.shape[1]), side="right"), held[2], radius))

    return run


def near_links(fps: DataFrame, radius: int, block: int = BLOCK) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints ``fp`` within the radius of each other."""
    if radius > PARTS - 2:
        raise ValueError(f"fingerprints that differ in {radius} bits need not agree on two of {PARTS} parts")
    edges = [64 * i // PARTS for i in range(PARTS + 1)]
    parts = [F.shiftrightunsigned("fp", low).bitwiseAND(F.lit((1 << high - low) - 1).cast("long")) for low, high in zip(edges, edges[1:])]
    keys = [F.struct(F.lit(n).alias("pair"), (parts[i] * 2048 + parts[j]).alias("part")) for n, (i, j) in enumerate(combinations(range(PARTS), 2))]
    dealt = fps.select("fp", F.explode(F.array(*keys)).alias("k")).select("k.pair", "k.part", "fp").repartition("pair", "part").sortWithinPartitions("pair", "part", "fp")
    found = materialize(dealt.mapInArrow(_in_buckets(radius, block), LINKS), "near-links")
    left, right = (found.where("fps is not null").select("pair", "part", F.col("block").alias(f"block_{s}"), F.col("fps").alias(f"fps_{s}")) for s in "ab")
    pairs = left.join(right, ["pair", "part"]).where("block_a <= block_b").repartition("pair", "part", "block_a", "block_b")

    def across(batch: pa.RecordBatch) -> pa.RecordBatch:
        a, b = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for x, y in zip(batch["fps_a"].to_pylist(), batch["fps_b"].to_pylist()):
            both = np.unique(np.frombuffer(x + y, dtype=np.int64))
            more = linked(np.zeros(both.size), both, radius)
            a, b = np.r_[a, more[0]], np.r_[b, more[1]]
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return found.where("a is not null").select("a", "b").union(map_batches(pairs.select("fps_a", "fps_b"), across, "a long, b long"))


def group_near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, fingerprint in hex and component (its smallest id) of every document."""
    prints = materialize(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    distinct = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = connected(near_links(distinct.select("fp"), radius)).withColumnRenamed("key", "fp")
    rooted = distinct.join(roots, "fp", "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = materialize(rooted.join(smallest, "root").select("fp", "component_id"), "fingerprint-groups")
    return prints.join(groups, "fp").select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def near_duplicates(spark, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return group_near_duplicates(table(spark, tables_dir, "documents"))


def keep_one_of_each_group(spark, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: keep the document with the smallest id of each near-duplicate group; rows without an id stay."""
    others = group_near_duplicates(docs).where("doc_id <> component_id").select(F.col("doc_id").alias("__copy"))
    return docs.join(others, F.col("doc_id") == F.col("__copy"), "left_anti")
