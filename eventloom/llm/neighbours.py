"""Approximate nearest neighbours along shifted space-filling curves.

Each of ``CURVES`` curves has random directions of its own: vectors are projected on them,
shifted, and ordered by their place on a Hilbert curve, on which near points mostly have
near places.  Spark sorts the vectors along all curves by ranges, so equal vectors and
crowded regions are spread like any others.  A query meets the blocks of vectors around its
place on every curve; the best of each block merge, ranked by exact distance.

How far a query must look depends on the data, so it is measured: for ``TESTS`` queries the
true neighbours are found among all vectors, and the window is the smallest that holds
``RECALL`` of them on one curve at least.  Vectors without any structure need windows of
nearly half the table; the more they cluster, the narrower the windows.

Defined cases: vectors that are null or zero, or hold a component that is null or not
finite, take no part.  Of rows that share an id the one with the smallest vector counts.
Shorter vectors are filled up with zeros.  Equal distances are ranked by id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventloom.llm.frames import map_batches, table
from eventloom.llm.vectors import matrix, one_row_per_id, pass_by, within
from eventloom.session import materialize

CURVES, DIRECTIONS, BITS = 4, 8, 7
BLOCK, AT_ONCE = 1 << 12, 64  # vectors in a block, and queries compared with them at a time
SAMPLE = 10_000  # vectors that the projections are scaled by
TESTS, RECALL = 100, 0.95


def hilbert(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of points (rows) with whole coordinates of so many bits."""
    x = points.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):  # turn and mirror each half, quarter, ... so that it joins on to the one before
        low = (1 << bit) - 1
        for axis in x:
            upper = (axis >> bit & 1).astype(bool)
            swap = np.where(upper, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(upper, low, swap)
            axis ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | axis >> bit & 1
    return key


class Curves:
    """Orderings of vectors, scaled by a sample of them."""

    def __init__(self, sample: np.ndarray) -> None:
        rng = np.random.default_rng(13)
        self.directions = rng.normal(size=(CURVES, sample.shape[1], DIRECTIONS))
        self.shifts = rng.random((CURVES, DIRECTIONS))
        self.shares = np.linspace(0, 1, 65)
        self.quantiles = np.quantile(sample @ self.directions, self.shares, axis=1)  # share, curve, direction

    def keys(self, rows: np.ndarray) -> np.ndarray:
        """For each curve the places of all rows."""
        out = []
        for n, projected in enumerate(rows @ self.directions):
            even = np.stack([np.interp(p, self.quantiles[:, n, i], self.shares) for i, p in enumerate(projected.T)], axis=1)
            out.append(hilbert(((even + self.shifts[n]) * ((1 << BITS - 1) - 1)).astype(np.int64), BITS))
        return np.stack(out)


def nearest_neighbours(vectors: DataFrame, queries: Column, most: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The vectors found nearest to each query, itself left out; ``queries`` is a condition on ``vectors``."""
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector"), F.coalesce(queries, F.lit(False)).alias("query"))
    rows = materialize(one_row_per_id(rows.where(within(F.col("vector")) & F.exists("vector", lambda x: x != 0))), "vectors")
    kind, element = (rows.schema[c].dataType.simpleString() for c in ("vec_id", "vector"))
    count, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not count:
        return vectors.sparkSession.createDataFrame([], f"query_id {kind}, rank int, vec_id {kind}, score double")
    drawn = F.xxhash64("vec_id"), "vec_id"
    curves = Curves(matrix(rows.orderBy(*drawn).limit(SAMPLE).select("vector").toArrow()["vector"].combine_chunks(), width))

    def ordered(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys = curves.keys(matrix(batch["vector"], width))
        all_rows = pa.array(np.tile(np.arange(batch.num_rows), CURVES))
        return pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(CURVES), batch.num_rows)), pa.array(keys.ravel()), *(batch[c].take(all_rows) for c in ("vec_id", "vector", "query"))], ["curve", "key", "vec_id", "vector", "query"])

    each = -(-count // BLOCK)  # blocks of a curve
    blocks = CURVES * each
    keyed = map_batches(rows, ordered, f"curve long, key long, vec_id {kind}, vector {element}, query boolean", BLOCK)
    keyed = keyed.repartitionByRange(min(blocks, 1 << 14), "curve", "key", "vec_id").sortWithinPartitions("curve", "key", "vec_id")
    keyed = materialize(keyed.withColumn("at", F.monotonically_increasing_id()), "curves")
    # The number holds the partition and the place in it; a row for each partition turns it into the place on the curve.
    part, own = F.shiftright("at", 33), F.col("at").bitwiseAND((1 << 33) - 1)
    sizes = keyed.groupBy(part.alias("part")).count().toPandas().sort_values("part")
    before = vectors.sparkSession.createDataFrame(list(zip(sizes["part"].tolist(), (sizes["count"].cumsum() - sizes["count"]).tolist())), "part long, before long")
    placed = keyed.join(F.broadcast(before), part == F.col("part")).select("curve", "vec_id", "vector", "query", (F.col("before") + own - F.col("curve") * count).alias("place"))

    def distances(held, batch: pa.RecordBatch) -> pa.RecordBatch:
        known, squares, ids = held
        own, names = matrix(batch["vector"], width), ids.to_numpy(zero_copy_only=False)
        query, found, score = [], [], []
        for at in range(0, batch.num_rows, AT_ONCE):
            part = own[at : at + AT_ONCE]
            rough = squares - 2 * part @ known.T
            rough[batch["vec_id"].to_numpy(zero_copy_only=False)[at : at + AT_ONCE, None] == names] = np.inf
            last = np.partition(rough, min(most, len(names)) - 1, axis=1)[:, min(most, len(names)) - 1]
            slack = 1e-9 * (squares.max() + (part**2).sum(axis=1))
            for n, (line, limit) in enumerate(zip(rough, last + slack)):
                near = np.flatnonzero((line <= limit) & (line < np.inf))
                exact = np.sqrt(((known[near] - part[n]) ** 2).sum(axis=1))
                best = np.lexsort((near, exact))[:most]
                query.extend([at + n] * best.size)
                found.append(near[best])
                score.append(exact[best])
        return pa.RecordBatch.from_arrays([batch["vec_id"].take(pa.array(query, pa.int64())), ids.take(pa.array(np.concatenate(found))), pa.array(np.concatenate(score))], ["query_id", "vec_id", "score"])

    def hold(block: pa.Table):
        known = matrix(block["vector"].combine_chunks(), width)
        return known, (known**2).sum(axis=1), block["vec_id"].combine_chunks()

    def search(asked: DataFrame, held: DataFrame, window: int) -> DataFrame:
        """The best of all blocks within the window around each query's places."""
        block = lambda place: F.col("curve") * each + F.floor(place / BLOCK)
        around = F.sequence(block(F.greatest(F.col("place") - window, F.lit(0))), block(F.least(F.col("place") + window, F.lit(count - 1))))
        asked = asked.select("vec_id", "vector", F.explode(around).alias("block"))
        held = held.select("vec_id", "vector", block(F.col("place")).alias("block"))
        found = pass_by(held, asked, blocks, hold, distances, f"query_id {kind}, vec_id {kind}, score double")
        found = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
        return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= most)

    tests = rows.where("query").orderBy(*drawn).limit(TESTS).select("vec_id")
    one_curve = placed.where("curve = 0")
    truth = materialize(search(one_curve.join(F.broadcast(tests), "vec_id"), one_curve, count), "true-neighbours")
    places = placed.select("curve", "vec_id", "place")
    near = truth.join(places, "vec_id").select("curve", "query_id", "vec_id", F.col("place").alias("there"))
    here = places.join(F.broadcast(tests), "vec_id").withColumnRenamed("vec_id", "query_id")
    gaps = near.join(here, ["curve", "query_id"]).groupBy("query_id", "vec_id").agg(F.min(F.abs(F.col("place") - F.col("there"))).alias("gap"))
    window = gaps.agg(F.percentile("gap", F.lit(RECALL))).first()[0] or 0
    return search(placed.where("query"), placed, int(np.ceil(window)))


def embedding_neighbours(spark, tables_dir: str, every: int = 100) -> DataFrame:
    """The ten nearest found for every row of ``embeddings`` whose id is a multiple of ``every``."""
    return nearest_neighbours(table(spark, tables_dir, "embeddings"), F.col("vec_id") % every == 0)
