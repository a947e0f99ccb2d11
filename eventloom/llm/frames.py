"""Helpers shared by the text operators.

Every operator reads the columns it needs by name and ignores all others, so
extra columns, whatever they are called, pass through or are left out without
clashing.  A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def table(spark, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a folder that only Spark may be able to open."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def in_fold(id_col: Column, folds: int, fold: int) -> Column:
    """Whether a row belongs to a fold, by the CRC-32 of its id written as text; never for a null id."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % folds == fold, F.lit(False))


def texts_of(column: pa.Array) -> list[str]:
    """The column's texts, with null as the empty text."""
    return ["" if x is None else x for x in column.to_pylist()]


def map_batches(df: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str, rows: int = 1 << 20) -> DataFrame:
    """Run ``work`` on each Arrow batch of ``df``, at most ``rows`` rows at a time; batches it answers with None are left out."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                if (out := work(batch.slice(at, rows))) is not None:
                    yield out

    return df.mapInArrow(run, schema)
