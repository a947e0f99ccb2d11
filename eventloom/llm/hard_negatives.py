"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Components become whole numbers, and a row's score is its exact inner product with the
anchor.  Several candidates share one wide integer: their components, made positive by a
bias, stand in separate fields of it, so one multiplication for each component of the
anchor serves them all, and their scores are read from the fields of the sum.

Candidates lie in blocks of ``BLOCK`` rows, and all anchors pass by each block twice: to
find the anchor's best positives, and then to find the negatives whose scores lie between
two shares of a positive's.  A block answers with its best few rows for an anchor, so what
is merged afterwards doesn't depend on how common a label is.

Defined cases: rows with a null label, a null vector or a component that is null or not
finite take no part, nor do vectors so long that a score could exceed ``LARGEST``.  Of rows
that share an id the one with the smallest label and vector counts.  Shorter vectors are
filled up with zeros.  Equal scores are ranked by id.  Positives with a score below zero
have no negatives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventloom.llm.vectors import matrix, one_row_per_id, pass_by, within
from eventloom.session import materialize

BLOCK, AT_ONCE = 1 << 14, 64  # candidates in a block, and anchors compared with them at a time
LARGEST = 1 << 55
NONE = np.iinfo(np.int64).min


class Packed:
    """Candidates (rows of whole numbers) packed into 64-bit integers; no score exceeds ``bound`` in size."""

    def __init__(self, rows: np.ndarray, bound: int) -> None:
        self.size, self.bound = len(rows), bound
        self.bits = (2 * bound).bit_length()
        self.fields = 64 // self.bits
        self.bias = int(np.abs(rows).max(initial=0))
        filled = np.zeros((-(-len(rows) // self.fields), self.fields, rows.shape[1]), dtype=np.uint64)
        filled.reshape(-1, rows.shape[1])[: len(rows)] = rows + self.bias
        self.shifts = np.arange(self.fields, dtype=np.uint64) * np.uint64(self.bits)
        self.wide = (filled << self.shifts[:, None]).sum(axis=1, dtype=np.uint64)

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """Exact inner products, a row for each anchor."""
        # All sums are taken modulo 2 ** 64.  Replacing the bias by the bound leaves each field between zero and twice the bound.
        total = (self.wide @ anchors.T.astype(np.uint64)).T
        change = (self.bound - self.bias * anchors.sum(axis=1)).astype(np.uint64)
        total += change[:, None] * (np.uint64(1) << self.shifts).sum(dtype=np.uint64)
        fields = (total[:, :, None] >> self.shifts) & np.uint64((1 << self.bits) - 1)
        return fields.reshape(len(anchors), -1)[:, : self.size].astype(np.int64) - self.bound


def best(scores: np.ndarray, allowed: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of each row's highest allowed scores; of equal ones the first count."""
    scores = np.where(allowed, scores, NONE)
    if scores.shape[1] <= most:
        return np.nonzero(scores > NONE)
    last = np.partition(scores, -most, axis=1)[:, -most, None]
    above = scores > last
    equal = (scores == last) & (last > NONE)
    equal &= np.cumsum(equal, axis=1) <= most - above.sum(axis=1, keepdims=True)
    return np.nonzero(above | equal)


def first_of(rows: DataFrame, by: list[str], score: str, candidate: str, most: int) -> DataFrame:
    """The rows with the highest scores in each group, with their rank."""
    order = Window.partitionBy(*by).orderBy(F.desc(score), candidate)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """The hardest negatives for each anchor and each of its best positives.

    ``anchors`` is a condition on ``vectors``.  Negatives score between the two
    percentages of the positive's score; a component x counts as floor(scale * x).
    """
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor"))
    width = max(1, rows.agg(F.max(F.size("vector"))).first()[0] or 1)
    rows = one_row_per_id(rows.where(F.col("label").isNotNull() & within(F.col("vector"), (LARGEST / width) ** 0.5 / scale - 1)))
    rows = materialize(rows, "vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + F.pow(F.floor(x.cast("double") * scale), F.lit(2)))
    count, longest = rows.agg(F.count("*"), F.max(square)).first()
    blocks, bound = -(-count // BLOCK), int(longest or 0) + 1
    held = rows.drop("anchor").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(max(blocks, 1))))
    asked = rows.where("anchor").drop("anchor").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(blocks, 1) - 1).cast("long"))))
    kind, low, high = rows.schema["vec_id"].dataType.simpleString(), *percent

    def whole(batch) -> np.ndarray:
        column = batch["vector"]
        return np.floor(scale * matrix(column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column, width)).astype(np.int64)

    def labels(batch) -> np.ndarray:
        return batch["label"].to_numpy(zero_copy_only=False) if isinstance(batch, pa.RecordBatch) else batch["label"].to_numpy()

    def hold(block: pa.Table):
        return Packed(whole(block), bound), labels(block), block["vec_id"].combine_chunks()

    def best_positives(block, batch: pa.RecordBatch) -> pa.RecordBatch:
        packed, known, ids = block
        anchor, candidate, score = [], [], []
        own, names = whole(batch), ids.to_numpy(zero_copy_only=False)
        for at in range(0, batch.num_rows, AT_ONCE):
            part = slice(at, at + AT_ONCE)
            scores = packed.scores(own[part])
            same = (labels(batch)[part, None] == known) & (batch["vec_id"].to_numpy(zero_copy_only=False)[part, None] != names)
            row, column = best(scores, same, positives)
            anchor.append(row + at)
            candidate.append(column)
            score.append(scores[row, column])
        return pa.RecordBatch.from_arrays([batch["vec_id"].take(pa.array(np.concatenate(anchor))), ids.take(pa.array(np.concatenate(candidate))), pa.array(np.concatenate(score))], ["anchor_id", "positive_id", "positive_score"])

    found = pass_by(held, asked, blocks, hold, best_positives, f"anchor_id {kind}, positive_id {kind}, positive_score long")
    found = first_of(found, ["anchor_id"], "positive_score", "positive_id", positives)
    found = materialize(found.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")), "positives")

    def best_negatives(block, batch: pa.RecordBatch) -> pa.RecordBatch:
        packed, known, ids = block
        pairs, candidate, score = [], [], []
        own, lists = whole(batch), batch["positives"]
        firsts = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
        pair = lists.flatten()
        limits = pair.field("positive_score").to_numpy()
        for at in range(0, batch.num_rows, AT_ONCE):
            part = slice(at, at + AT_ONCE)
            scores = packed.scores(own[part])
            other = labels(batch)[part, None] != known
            for n in range(positives):
                rows = np.flatnonzero(np.diff(firsts)[part] > n)
                own_pair = firsts[:-1][part][rows] + n
                limit = limits[own_pair, None]
                fits = other[rows] & (100 * scores[rows] >= low * limit) & (100 * scores[rows] <= high * limit)
                row, column = best(scores[rows], fits, negatives)
                pairs.append(own_pair[row])
                candidate.append(column)
                score.append(scores[rows[row], column])
        pairs = np.concatenate(pairs)
        anchor = np.searchsorted(firsts, pairs, side="right") - 1
        chosen = pair.take(pa.array(pairs))
        return pa.RecordBatch.from_arrays(
            [batch["vec_id"].take(pa.array(anchor)), chosen.field("positive_id"), chosen.field("positive_score"), ids.take(pa.array(np.concatenate(candidate))), pa.array(np.concatenate(score))],
            ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"],
        )

    asked = asked.join(found, asked["vec_id"] == found["anchor_id"]).drop("anchor_id")
    hard = pass_by(held, asked, blocks, hold, best_negatives, f"anchor_id {kind}, positive_id {kind}, positive_score long, negative_id {kind}, negative_score long")
    hard = first_of(hard, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return hard.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
