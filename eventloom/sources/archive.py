"""Reading hourly archives: gzip NDJSON files, or a table of their lines.

An archive is one gzip file per UTC hour.  Gzip cannot be split, so each file
is read by one task, in order.  Lines carry the archive's base name as
``source_file`` and their place in the file as ``line_no``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.schemas import ARCHIVE_LINE
from eventloom.session import join_path


def read_archive_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read gzip archives into ``source_file, line_no, line`` rows.

    ``line_no`` is the line's position in its file, from 0, whichever other files are
    read and however Spark divides the work.  Only a line feed ends a line, so a carriage
    return stays part of it, and blank lines count.
    """
    text = spark.read.option("lineSep", "\n").text(paths)
    named = text.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_name").alias("source_file"), F.col("value").alias("line"))

    def number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, count = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            paths = batch["path"]
            changes = np.flatnonzero(pc.not_equal(paths[1:], paths[:-1]).to_numpy(zero_copy_only=False)) + 1
            starts, ends = np.r_[0, changes], np.r_[changes, batch.num_rows]
            numbers = np.arange(batch.num_rows) - np.repeat(starts, ends - starts)
            if paths[0].as_py() == path:
                numbers[: ends[0]] += count
            path, count = paths[-1].as_py(), int(numbers[-1]) + 1
            yield pa.RecordBatch.from_arrays([batch["source_file"], pa.array(numbers), batch["line"]], ["source_file", "line_no", "line"])

    return named.mapInArrow(number, "source_file string, line_no long, line string")


def archive_reader(spark: SparkSession, bucket: str) -> Callable[[list[str]], DataFrame]:
    """A function that reads the named gzip archives of a bucket or folder."""
    return lambda names: read_archive_files(spark, [join_path(bucket, name) for name in names])


def read_archive_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of archive lines under its fixed schema."""
    return spark.read.schema(ARCHIVE_LINE).parquet(path)


def spread(lines: DataFrame) -> DataFrame:
    """Spread lines over the cluster's cores when the input has fewer partitions than cores.

    Parsing JSON is the costly step, and a few large files (or one Parquet
    row group) would otherwise be parsed by a few tasks.  Inputs of many
    files already have enough partitions and are left as they are.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < cores:
        return lines.repartition(cores)
    return lines


def non_blank(lines: DataFrame) -> DataFrame:
    """Lines holding at least one non-white-space character, spread for parsing."""
    return spread(lines.where(F.col("line").rlike(r"\S")))
