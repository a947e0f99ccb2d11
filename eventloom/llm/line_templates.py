"""Line dedup by log templates.

Lines are parsed by a tree of fixed depth: first by their number of tokens, then by
their first ``LEADING`` tokens, where a token with a digit counts as a variable field.

A line recurs if others are equal to it, digits included: of ``LONG`` or more tokens from
two documents on, shorter ones, which documents may share by chance, from ``least`` on.
Where lines differ it takes ``VARIED`` documents, as two sentences about different things
may well be built alike.  Such lines form a template: they agree at ``ALIKE`` of their
places, fields counted as equal, and have the same word at ``FIXED``.  Recurring lines stay
in the document with the smallest id and leave the others.

Lines that agree at so many places have one of a few stretches in common.  So the lines of
a leaf are compared among those that share a stretch, if enough documents do, and no task
gets a whole leaf.  There they are parted at the place where most of them agree, and again,
until the rest agrees at enough places; the work grows with the number of lines, not with
its square.  Equal lines are shuffled as one row with a count, and the uses of a line are
spread over several tasks, so a line that a third of all documents hold costs no more than
others.

Defined cases: null texts stay null and empty ones empty; blank lines stay; a document
may lose all its lines and then has an empty text; rows without an id are neither
counted nor changed; rows that share an id are one document.
"""

from __future__ import annotations

import itertools
import math
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.llm.frames import map_batches, table, texts_of
from eventloom.llm.sketch import bit_map
from eventloom.session import materialize

LEADING = 3
AT_ONCE = 500  # documents whose lines a task holds at a time
ALIKE, FIXED = 0.8, 0.5
LONG = 8  # tokens of a line that two documents hardly share by chance
VARIED = 5  # documents that must share a template whose lines differ
SPREAD = 8  # tasks over which the uses of one line are spread
FIELD = "<*>"
DIGIT = re.compile(r"\d")


def key_of(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


def parsed(text: str) -> dict[str, tuple[str, int]]:
    """For each distinct line that is not blank, white space aside, its masked form and its leaf in the tree."""
    found = {}
    for line in set(text.split("\n")):
        if tokens := line.split():
            own = " ".join(tokens)
            masked = [FIELD if DIGIT.search(t) else t for t in tokens] if DIGIT.search(line) else tokens
            found[own] = " ".join(masked), key_of(" ".join([str(len(tokens)), *masked[:LEADING]]))
    return found


def stretches(leaf: int, tokens: np.ndarray) -> list[int]:
    """A key for each stretch of a line; lines that agree at enough places share one at least."""
    others = tokens.size - math.ceil(ALIKE * tokens.size - 1e-9)
    parts = np.array_split(tokens[LEADING:], others + 1)  # the leaf's lines agree at the leading places
    return [xxhash.xxh3_64_intdigest(part.tobytes(), seed=(leaf + n) & 0xFFFFFFFF) - (1 << 63) for n, part in enumerate(parts)]


def templates_among(lines: np.ndarray, uses: np.ndarray, least: int) -> Iterator[np.ndarray]:
    """Places of the lines (rows of token keys, zero for a field) of each template with enough uses."""
    size = lines.shape[1]
    groups = [(np.arange(len(lines)), np.zeros(size, dtype=bool))]  # lines, and places at which they are known to vary
    while groups:
        own, varies = groups.pop()
        if uses[own].sum() < least:
            continue
        rows = lines[own]
        same = (rows == rows[0]).all(axis=0)
        if same.sum() >= ALIKE * size - 1e-9:
            if (same & (rows[0] != 0)).sum() >= FIXED * size:
                yield own
            continue
        left = np.flatnonzero(~same & ~varies)
        if not left.size:
            continue
        # A token that a fifth of the lines have at a place is met at one of these in sorted order.
        common = np.sort(rows[:, left], axis=0)[(np.array([0.1, 0.3, 0.5, 0.7, 0.9]) * len(own)).astype(int)]
        counts = np.stack([(rows[:, left] == c).sum(axis=0) for c in common])
        row, column = np.unravel_index(counts.argmax(), counts.shape)
        place, token = left[column], common[row, column]
        if counts[row, column] * 10 >= len(own):
            has = rows[:, place] == token
            groups += [(own[has], varies), (own[~has], varies)]
            continue
        # No token stands out: one group for each that has enough uses, and one for all others.
        _, which = np.unique(rows[:, place], return_inverse=True)
        enough = np.bincount(which, weights=uses[own]) >= least
        order = np.argsort(which, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(which[order])) + 1):
            if enough[which[part[0]]]:
                groups.append((own[part], varies))
        varies = varies.copy()
        varies[place] = True
        groups.append((own[~enough[which]], varies))


def lists_of(column: pa.ListArray) -> list[np.ndarray]:
    """The lists of whole numbers as arrays."""
    return np.split(column.flatten().to_numpy(), column.offsets.to_numpy()[1:-1] - column.offsets[0].as_py())


def varied_templates(distinct: DataFrame) -> DataFrame:
    """Masked lines (``line``) and the smallest key in their template, from one row for each masked line."""
    tokens = F.transform(F.split("tokens", " "), lambda t: F.when(t == FIELD, F.lit(0)).otherwise(F.xxhash64(t)))
    distinct = distinct.select("leaf", "line", "n", tokens.alias("tokens"))

    def keys(batch: pa.RecordBatch) -> pa.RecordBatch:
        own = [stretches(leaf, tokens) for leaf, tokens in zip(batch["leaf"].to_pylist(), lists_of(batch["tokens"]))]
        rows = pa.array(np.repeat(np.arange(len(own)), list(map(len, own))))
        return pa.RecordBatch.from_arrays([pa.array([k for ks in own for k in ks], pa.int64()), *(batch[c].take(rows) for c in columns)], ["key", *columns])

    columns = ["n"]
    counted = map_batches(distinct, keys, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    shared = bit_map(materialize(counted.where(F.col("n") >= VARIED).select("key"), "stretches"))

    def shared_stretches(batch: pa.RecordBatch) -> pa.RecordBatch:
        own = [(row, key) for row, (leaf, tokens) in enumerate(zip(batch["leaf"].to_pylist(), lists_of(batch["tokens"]))) for key in stretches(leaf, tokens)]
        rows, found = np.array(own, dtype=np.int64).reshape(-1, 2).T
        keep = shared.holds(found)
        return pa.RecordBatch.from_arrays([pa.array(found[keep]), *(batch[c].take(pa.array(rows[keep])) for c in ("line", "n", "tokens"))], ["key", "line", "n", "tokens"])

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(b["key"].to_pylist(), b["line"].to_pylist(), b["n"].to_pylist(), lists_of(b["tokens"])))
        for _, group in itertools.groupby(rows, key=lambda r: (r[0], r[3].size)):
            _, lines, n, tokens = zip(*group)
            lines, n = np.array(lines, dtype=np.int64), np.array(n)
            for own in templates_among(np.stack(tokens), n, VARIED):
                yield pa.RecordBatch.from_arrays([pa.array(lines[own]), pa.array(np.full(own.size, lines[own].min()))], ["line", "template"])

    dealt = map_batches(distinct, shared_stretches, "key long, line long, n long, tokens array<long>").repartition("key").sortWithinPartitions("key", F.size("tokens"), "line")
    return dealt.mapInArrow(find, "line long, template long").distinct()


def recurring_lines(docs: DataFrame, least: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keys of the lines to drop (``own``), by document."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
    kind = docs.schema[id_col].dataType.simpleString()

    def leaf_keys(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([k for t in texts_of(batch["text"]) for k in {leaf for _, leaf in parsed(t).values()}], pa.int64())], ["key"])

    shared = bit_map(materialize(map_batches(rows.select("text"), leaf_keys, "key long", AT_ONCE).groupBy("key").count().where("count > 1").select("key"), "leaves"))

    def lines(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [(doc, leaf, own, masked) for doc, text in enumerate(texts_of(batch["text"])) for own, (masked, leaf) in parsed(text).items()]
        keep = shared.holds(np.array([leaf for _, leaf, _, _ in found], dtype=np.int64))
        kept = [(doc, leaf, key_of(own), key_of(masked), masked) for (doc, leaf, own, masked), k in zip(found, keep) if k]
        doc, *columns = zip(*kept) if kept else [()] * 5
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(doc, pa.int64())), *(pa.array(c, k) for c, k in zip(columns, kinds))], ["doc_id", "leaf", "own", "line", "tokens"])

    held = materialize(map_batches(rows, lines, f"doc_id {kind}, leaf long, own long, line long, tokens string", AT_ONCE), "shared-lines")
    words = F.length("tokens") - F.length(F.replace("tokens", F.lit(" "))) + 1
    equal = held.groupBy("own").agg(F.count_distinct("doc_id").alias("docs"), F.min("doc_id").alias("first"), F.max(words).alias("words"))
    equal = equal.where((F.col("docs") >= least) | (F.col("docs") >= 2) & (F.col("words") >= LONG)).select("own", "first")

    distinct = held.groupBy("leaf", "line").agg(F.first("tokens").alias("tokens"), F.count("*").alias("n"))
    templates = materialize(varied_templates(distinct), "templates")
    uses = materialize(spread_join(held.select("doc_id", "own", "line"), templates, "line"), "template-lines")
    varied = uses.groupBy("template").agg(F.count_distinct("doc_id").alias("docs"), F.min("doc_id").alias("first")).where(F.col("docs") >= VARIED)

    gone = [spread_join(held.select("doc_id", "own"), equal, "own"), spread_join(uses, varied, "template")]
    return gone[0].select("doc_id", "own", "first").union(gone[1].select("doc_id", "own", "first")).where("doc_id <> first").select("doc_id", "own")


def spread_join(uses: DataFrame, few: DataFrame, key: str) -> DataFrame:
    """Join on a key that many rows of ``uses`` may share, each key's rows dealt to ``SPREAD`` tasks."""
    few = few.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return uses.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).cast("int")).join(few, [key, "part"]).drop("part")


def without_lines(text: str | None, lines: list[int] | None) -> str | None:
    if text is None or not lines:
        return text
    gone = set(lines)
    return "\n".join(x for x in text.split("\n") if key_of(" ".join(x.split())) not in gone)


def drop_recurring_lines(spark, docs: DataFrame, tables_dir: str | None = None, least: int = 3) -> DataFrame:
    """Pipeline stage: the documents without their recurring lines, with the same columns."""
    gone = recurring_lines(docs, least).groupBy("doc_id").agg(F.collect_set("own").alias("__lines")).withColumnRenamed("doc_id", "__id")
    joined = docs.join(gone, F.col("doc_id") == F.col("__id"), "left").drop("__id")
    text = joined.schema.names.index("text")

    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = pa.array([without_lines(t, x) for t, x in zip(batch["text"].to_pylist(), batch["__lines"].to_pylist())], pa.string())
            columns = [new if i == text else c for i, c in enumerate(batch.columns) if batch.schema.names[i] != "__lines"]
            yield pa.RecordBatch.from_arrays(columns, [n for n in batch.schema.names if n != "__lines"])

    out = joined.mapInArrow(clean, docs.schema)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def documents_without_recurring_lines(spark, tables_dir: str) -> DataFrame:
    """All documents without their recurring lines."""
    return drop_recurring_lines(spark, table(spark, tables_dir, "documents"))
