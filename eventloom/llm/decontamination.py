"""Benchmark decontamination by edit distance in words.

A document is contaminated by a benchmark item if some stretch of it turns into the
item with edits (insert, delete or replace a word) to at most a fifth of the item's
words; case and ASCII punctuation do not count.

Item-sized windows of the document are embedded by random walks: at every step the
current word is written down and a random bit, fixed by the step and the word,
decides whether the walk moves on.  Texts a few edits apart fall back into step, so
their embeddings differ in few places.  Each repetition walks anew and samples some
places; windows that agree with an item there are candidates, and the exact edit
distance decides.  A walk covers at most ``REACH`` words, so in a longer item each repetition
begins elsewhere.  Repetitions are added until items of the benchmark, edited at
random to the limit, are found at ``RECALL`` or better at each of several lengths, the
shortest and the longest included.  If ``MOST`` repetitions do not reach it, a warning
names the lengths and what they reach.

With so few edits many short runs of the item's words must be left whole (each edit
breaks as many runs as a run has words).  Only windows that hold so many runs from the
benchmark are embedded, which loses none.

The benchmark is a stated set of queries: it is sent to all tasks in sets of at most
``SET_BYTES`` bytes, one pass over the documents for each, so its size is not limited.

Defined cases: null and empty texts are clean; items without words match nothing;
equal items are reported each on its own, and a document that holds an item several
times is reported once, with the fewest edits and their first place.
"""

from __future__ import annotations

import logging
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.llm.frames import map_batches, table, texts_of

EDITS = 0.2  # of an item's words
RECALL = 0.99
SAMPLES, MOST = 2, 64  # places sampled in a repetition, and repetitions at most
REACH = 60  # words that a walk covers
SET_BYTES = 1 << 24
LENGTHS, TESTS = 8, 400  # lengths at which recall is measured, and edited items for each
MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum())


def words_of(text: str) -> list[bytes]:
    return text.lower().encode("utf-8", "replace").translate(None, MARKS).split()


def edits_within(item: np.ndarray, regions: np.ndarray) -> np.ndarray:
    """Least edits that turn some stretch of each region (a row of word numbers) into the item."""
    width = np.arange(regions.shape[1] + 1)
    cost = np.zeros((regions.shape[0], width.size), dtype=np.int64)
    for n, word in enumerate(item, 1):
        new = np.minimum(cost[:, 1:] + 1, cost[:, :-1] + (regions != word))
        new = np.concatenate([np.full((len(new), 1), n), new], axis=1)
        cost = np.minimum.accumulate(new - width, axis=1) + width
    return cost.min(axis=1)


class Benchmark:
    """Items ready to be searched for in texts."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        split = [(i, words_of(t or "")) for i, t in sorted(items, key=lambda x: (x[0] is None, x[0] or 0))]
        split = [(i, w) for i, w in split if w]
        self.ids = [i for i, _ in split]
        self.numbers = {w: n for n, w in enumerate(sorted({w for _, ws in split for w in ws}), 1)}  # 0: any other word
        self.items = [np.array([self.numbers[w] for w in ws]) for _, ws in split]
        self.limits = [int(EDITS * i.size) for i in self.items]
        # Of n words with e edited, the rest lies in e + 1 runs at most, so one has this length at least.
        self.run = min((-(-(i.size - e) // (e + 1)) for i, e in zip(self.items, self.limits)), default=1)
        runs: dict[int, set[tuple[int, int]]] = {}
        for item in self.items:
            for at, key in enumerate(self.runs(item).tolist()):
                runs.setdefault(key, set()).add((item.size, at))
        self.keys = np.array(sorted(runs), dtype=np.int64)
        # Windows to lay around a run: their size and the words before the run, as in the items that hold it.
        places = [sorted(runs[k]) for k in self.keys.tolist()]
        self.places = np.array([p for own in places for p in own]).reshape(-1, 2)
        self.counts = np.array([len(own) for own in places], dtype=np.int64)
        self.firsts = np.cumsum(self.counts) - self.counts
        rng = np.random.default_rng(11)
        self.moves = rng.integers(0, 2, (MOST, 2 * REACH, 256), dtype=np.uint8)  # by repetition, step and the word's number modulo 256
        self.share = np.sort(rng.random((MOST, SAMPLES)), axis=1)
        self.begin = rng.random((MOST, 1))  # of the way to the last place at which a walk can begin
        self.tables: list[dict[int, list[int]]] = []
        self._repeat_until_found()

    def runs(self, words: np.ndarray) -> np.ndarray:
        """A key for every run of known words; zero where one is not in the benchmark."""
        size = words.size - self.run + 1
        if size <= 0:
            return np.zeros(0, dtype=np.int64)
        key, known = np.zeros(size, dtype=np.int64), np.ones(size, dtype=bool)
        for i in range(self.run):
            part = words[i : i + size]
            key = key * 1_000_003 + part
            known &= part > 0
        return np.where(known, np.maximum(key & 0x7FFFFFFFFFFFFFFF, 1), 0)

    def embed(self, words: np.ndarray, starts: np.ndarray, sizes: np.ndarray, first: int, last: int) -> np.ndarray:
        """For each repetition from first to last and each window, the key of the places sampled on its walk."""
        at = np.maximum(starts + (self.begin[first:last] * np.maximum(sizes - REACH, 0)).astype(np.int64), 0)
        end = np.maximum(starts, 0) + sizes
        sampled = (self.share[first:last, :, None] * 2 * np.minimum(sizes, REACH)).astype(np.int64)  # a walk takes about two steps for a word
        key = np.repeat(sizes[None, :], last - first, axis=0)
        rows = np.arange(first, last)[:, None]
        for step in range(int(sampled.max()) + 1):
            word = np.where(at < end, words[np.minimum(at, words.size - 1)], -1)
            for place in range(SAMPLES):
                if (now := sampled[:, place] == step).any():
                    key = np.where(now, key * 1_000_003 + word, key)
            at += self.moves[rows, step, word & 255]
        return key

    def windows(self, words: np.ndarray) -> np.ndarray:
        """Sizes and starts of the windows that hold enough runs from the benchmark."""
        keys = self.runs(words)
        hits = np.flatnonzero(keys)
        rank = np.minimum(np.searchsorted(self.keys, keys[hits]), self.keys.size - 1)
        good = self.keys[rank] == keys[hits]
        hits, rank = hits[good], rank[good]
        if not hits.size:
            return np.zeros((2, 0), dtype=np.int64)
        counts = self.counts[rank]
        place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts - self.firsts[rank], counts)
        sizes, starts = self.places[place, 0], np.repeat(hits, counts) - self.places[place, 1]
        # A long item whose beginning lost many words may seem to begin before the text; walks then begin inside it.
        starts = np.where(sizes <= REACH, np.maximum(starts, 0), starts)
        limits = (EDITS * sizes).astype(np.int64)
        whole = np.searchsorted(hits, starts + sizes + limits) - np.searchsorted(hits, starts - limits)
        enough = whole >= np.maximum(1, sizes + 1 - self.run * (limits + 1))
        return np.unique(np.stack([sizes[enough], starts[enough]], axis=1), axis=0).T

    def _edited(self, item: int, rng: random.Random) -> list[int]:
        """Words of an item with as many edits as its limit allows.

        Besides replaced words it has either missing or added ones, and none is added at the
        beginning, so no edit takes back another.
        """
        words = [[w] for w in self.items[item].tolist()]
        add = rng.random() < 0.5
        for at in rng.sample(range(len(words)), self.limits[item]):
            words[at] = [0] if rng.random() < 0.5 or add and at == 0 else [0, *words[at]] if add else []
        return [w for own in words for w in own]

    def _repeat_until_found(self) -> None:
        if not self.items:
            return
        rng = random.Random(3)
        sizes = np.array([i.size for i in self.items])
        lengths = np.unique(sizes)
        lengths = lengths[np.unique(np.linspace(0, lengths.size - 1, LENGTHS).round().astype(int))]
        tests = np.array([rng.choice(own) for n in lengths for own in [np.flatnonzero(sizes == n).tolist()] for _ in range(TESTS)])
        # All tests make one text, each after other words, as a window may begin before the words that are left.
        parts = [[*[0] * self.items[i].size, *self._edited(i, rng)] for i in tests.tolist()]
        ends, text = np.cumsum([len(p) for p in parts]), np.array([w for p in parts for w in p])
        size, start = self.windows(text)
        test = np.searchsorted(ends, start, side="right")
        own = size == sizes[tests[test]]
        size, start, test = size[own], start[own], test[own]
        words, firsts = np.concatenate(self.items), np.cumsum(sizes) - sizes
        missed = np.ones(tests.size, dtype=bool)
        while len(self.tables) < MOST and (not self.tables or missed.reshape(-1, TESTS).mean(axis=1).max() > 1 - RECALL + 1e-9):
            n = len(self.tables)
            found: dict[int, list[int]] = {}
            for i, key in enumerate(self.embed(words, firsts, sizes, n, n + 1)[0].tolist()):
                found.setdefault(key, []).append(i)
            self.tables.append(found)
            left = missed[test]
            size, start, test = size[left], start[left], test[left]
            if test.size:
                for at, key in zip(test.tolist(), self.embed(text, start, size, n, n + 1)[0].tolist()):
                    missed[at] &= tests[at] not in found.get(key, ())
        self.recall = dict(zip(lengths.tolist(), (1 - missed.reshape(-1, TESTS).mean(axis=1)).tolist()))
        if low := {n: r for n, r in self.recall.items() if r < RECALL - 1e-9}:
            logging.getLogger(__name__).warning("Edited benchmark items are found less often than %s; by their number of words: %s", RECALL, low)

    def search(self, text: str) -> list[tuple[int, int, int]]:
        """Items found in a text: place in ``ids``, fewest edits and the first word of the window."""
        if not self.items:
            return []
        own = words_of(text)
        words = np.fromiter(map(self.numbers.get, own, [0] * len(own)), dtype=np.int64, count=len(own))
        sizes, starts = self.windows(words)
        if not sizes.size:
            return []
        best: dict[int, tuple[int, int]] = {}
        candidates: set[tuple[int, int]] = set()
        for found, keys in zip(self.tables, self.embed(words, starts, sizes, 0, len(self.tables)).tolist()):
            for start, key in zip(starts.tolist(), keys):
                candidates.update((i, start) for i in found.get(key, ()))
        near = sorted(candidates)
        firsts = [n for n, (i, start) in enumerate(near) if not n or near[n - 1][0] != i or start - near[n - 1][1] > self.limits[i]]
        for n, after in zip(firsts, [*firsts[1:], len(near)]):  # windows of an item that lie close together are checked as one
            (i, start), last = near[n], near[after - 1][1]
            limit = self.limits[i]
            region = words[max(0, start - limit) : last + self.items[i].size + limit]
            start = max(start, 0)
            edits = int(edits_within(self.items[i], region[None, :])[0])
            if edits <= limit and (edits, start) < best.get(i, (limit + 1, 0)):
                best[i] = (edits, start)
        return [(i, *found) for i, found in sorted(best.items())]


def benchmark_sets(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> list[Benchmark]:
    """The benchmark in sets of bounded size."""
    rows = items.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    size = rows.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16)).first()[0] or 0
    sets = -(-2 * size // SET_BYTES) if size > SET_BYTES else 1  # half full on average where there are several
    own = F.pmod(F.xxhash64("id", "text"), F.lit(sets))
    return [Benchmark([tuple(r) for r in rows.where(own == n).collect()]) for n in range(sets)]


def find_leaks(docs: DataFrame, benchmark: list[Benchmark], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A row for every document and benchmark item found in it."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"doc_id {kind}, item_id long, edits int, item_words int, first_word int"

    def finder(items: Benchmark):
        def find(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [(doc, items.ids[i], edits, items.items[i].size, at) for doc, text in enumerate(texts_of(batch["text"])) for i, edits, at in items.search(text)]
            columns = list(zip(*found)) or [[]] * 5
            types = [pa.int64(), pa.int32(), pa.int32(), pa.int32()]
            return pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(columns[0], pa.int64())), *(pa.array(c, t) for c, t in zip(columns[1:], types))], ["doc_id", "item_id", "edits", "item_words", "first_word"])

        return find

    out = docs.sparkSession.createDataFrame([], schema)
    for items in benchmark:
        out = out.union(map_batches(rows, finder(items), schema))
    return out


def benchmark_leaks(spark, tables_dir: str) -> DataFrame:
    """Benchmark items found in any document."""
    return find_leaks(table(spark, tables_dir, "documents"), benchmark_sets(table(spark, tables_dir, "benchmark")))


def drop_contaminated(spark, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: leave out documents that hold a benchmark item."""

    def clean(items: Benchmark):
        return lambda batches: (b.filter(pa.array([not items.search(t) for t in texts_of(b["text"])], pa.bool_())) for b in batches if b.num_rows)

    for items in benchmark_sets(table(spark, tables_dir, "benchmark")):
        docs = docs.mapInArrow(clean(items), docs.schema)
    return docs
