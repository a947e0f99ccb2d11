"""Helpers of the operators on vectors: matrices from columns, and blocks of rows that queries pass by."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_TASKS = 1 << 14


def within(vector: Column, limit: float = math.inf) -> Column:
    """Whether a vector is there and each component is a number smaller than ``limit`` in size."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < limit, F.lit(False))), F.lit(False))


def one_row_per_id(df: DataFrame) -> DataFrame:
    """Of the rows that share a ``vec_id`` the one with the smallest other columns, which also deals them evenly over the tasks."""
    others = [c for c in df.columns if c != "vec_id"]
    return df.where("vec_id is not null").groupBy("vec_id").agg(F.min(F.struct(*others)).alias("own")).select("vec_id", "own.*")


def matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones are filled up with zeros."""
    out = np.zeros((len(column), width))
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def pass_by(held: DataFrame, queries: DataFrame, blocks: int, hold: Callable, work: Callable, schema: str) -> DataFrame:
    """Let queries pass by the rows of each block that they are sent to.

    The column ``block`` (from 0) says where a row belongs, and a query is there once for
    each block it is to meet.  A task holds the rows of one block at a time, in the order
    of their ``vec_id``, as ``hold`` makes them of an Arrow table.  The queries come in
    batches, and ``work`` answers each with rows; so no task needs memory for more than a
    block and a batch, however many queries there are.
    """
    both = held.withColumn("asks", F.lit(False)).unionByName(queries.withColumn("asks", F.lit(True)), allowMissingColumns=True)
    dealt = both.repartitionById(max(1, min(blocks, MOST_TASKS)), F.col("block").cast("int")).sortWithinPartitions("block", "asks", "vec_id")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, rows, ready = None, [], None
        for batch in batches:
            numbers, asks = batch["block"].to_numpy(), batch["asks"].to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(numbers) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
                if start == end:
                    continue
                if numbers[start] != block:
                    block, rows, ready = numbers[start], [], None
                if not asks[start]:
                    rows.append(batch.slice(start, end - start))
                elif rows:
                    if ready is None:
                        ready = hold(pa.Table.from_batches(rows).combine_chunks())
                    yield work(ready, batch.slice(start, end - start))

    return dealt.mapInArrow(run, schema)
