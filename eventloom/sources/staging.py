"""Staging files between processing and loading, and re-chunking of large archives.

Staging files are gzip NDJSON, one archive per file and at most a fixed
number of lines each, named ``processed/<archive>-chunk-NNN.ndjson.gz``.
Spark writes them with ``maxRecordsPerFile`` under one folder per archive;
the job then gives each file its final name (one rename per file, done on
the driver through the Hadoop file system, as an output commit).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventloom.schemas import FLAT_COLUMNS, FLAT_EVENT
from eventloom.session import join_path, materialize
from eventloom.sources.warehouse import read_events, replace_events, with_event_date

STAGING_PREFIX = "processed"
ROWS_PER_STAGING_FILE = 50_000
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def write_staging(events: DataFrame, out_dir: str, rows_per_file: int = ROWS_PER_STAGING_FILE) -> None:
    """Write flat events (with ``source_file``) as gzip NDJSON staging files under ``out_dir/processed``.

    Every key is written, nulls included; timestamps keep microseconds;
    text is written as UTF-8 without escaping.  Empty archives write nothing.
    """
    spark = events.sparkSession
    scratch = join_path(out_dir, "_chunks")
    (
        events.select("source_file", *FLAT_COLUMNS)
        .hint("rebalance", "source_file")
        .write.partitionBy("source_file")
        .option("maxRecordsPerFile", rows_per_file)
        .option("compression", "gzip")
        .option("ignoreNullFields", "false")
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        .mode("errorifexists")
        .json(scratch)
    )
    fs, root, jvm = _fs(spark, scratch)
    target = jvm.org.apache.hadoop.fs.Path(join_path(out_dir, STAGING_PREFIX))
    fs.mkdirs(target)
    for part_dir in fs.listStatus(root):
        if not part_dir.isDirectory():
            continue
        name = part_dir.getPath().getName()
        if not name.startswith("source_file="):
            continue
        archive = jvm.java.net.URLDecoder.decode(name[len("source_file="):], "UTF-8")
        stem = archive[: -len(".json.gz")] if archive.endswith(".json.gz") else archive
        files = sorted(
            f.getPath().getName() for f in fs.listStatus(part_dir.getPath()) if f.getPath().getName().endswith(".json.gz")
        )
        for i, fname in enumerate(files):
            src = jvm.org.apache.hadoop.fs.Path(part_dir.getPath(), fname)
            fs.rename(src, jvm.org.apache.hadoop.fs.Path(target, f"{stem}-chunk-{i:03d}.ndjson.gz"))
    fs.delete(root, True)


def staged_source_file(file_name) -> F.Column:
    """Archive name of a staging file: ``<archive>-chunk-NNN.ndjson.gz`` -> ``<archive>.json.gz``."""
    return F.concat(F.regexp_extract(file_name, r"^(.*)-chunk-[0-9]+\.ndjson\.gz$", 1), F.lit(".json.gz"))


def read_staging(spark: SparkSession, staging_root: str, mode: str = "FAILFAST") -> DataFrame:
    """Read staging files under ``staging_root/processed`` with the flat schema; unknown keys are ignored.

    Only ``*.ndjson.gz`` files are read.  Adds ``staged_file``
    (``processed/<name>``) and the ``source_file`` it came from.
    """
    rows = (
        spark.read.schema(FLAT_EVENT)
        .option("mode", mode)
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        .option("pathGlobFilter", "*.ndjson.gz")
        .json(join_path(staging_root, STAGING_PREFIX))
    )
    name = F.col("_metadata.file_name")
    return rows.select(
        F.concat(F.lit(f"{STAGING_PREFIX}/"), name).alias("staged_file"),
        staged_source_file(name).alias("source_file"),
        *FLAT_COLUMNS,
    )


def load_staged(spark: SparkSession, staging_root: str, table_path: str) -> DataFrame:
    """Load staging files into an event table partitioned by day and archive; return one load record per file.

    All rows of an archive are replaced, so loading it again leaves the table
    unchanged, also when it was staged anew in fewer files.  Source files are
    never deleted.
    """
    staged = materialize(with_event_date(read_staging(spark, staging_root)), "staged")
    replace_events(spark, staged.drop("staged_file"), staged, table_path)
    return staged.groupBy("staged_file", "source_file").agg(F.count(F.lit(1)).alias("rows_loaded"))


def read_loaded(spark: SparkSession, table_path: str) -> DataFrame:
    """The event table as written by ``load_staged``."""
    return read_events(spark, table_path).where(F.col("event_id").isNotNull())


def split_archives(lines: DataFrame, out_dir: str, lines_per_chunk: int = 10_000) -> DataFrame:
    """Re-chunk archives into files of ``lines_per_chunk`` lines and return the manifest.

    Lines are ranked by ``line_no`` within their file (blank lines included);
    each chunk is written as a text folder ``source_file=<f>/chunk_no=<k>``
    holding its lines verbatim and in order.
    """
    w = Window.partitionBy("source_file").orderBy("line_no")
    ranked = lines.withColumn("chunk_no", ((F.row_number().over(w) - 1) / lines_per_chunk).cast("int"))
    (
        ranked.repartition("source_file", "chunk_no")
        .sortWithinPartitions("source_file", "chunk_no", "line_no")
        .select("source_file", "chunk_no", "line")
        .write.partitionBy("source_file", "chunk_no")
        .mode("errorifexists")
        .text(join_path(out_dir, "chunks"))
    )
    manifest = ranked.groupBy("source_file", "chunk_no").agg(
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
        F.count(F.lit(1)).alias("line_count"),
    )
    manifest.write.mode("errorifexists").parquet(join_path(out_dir, "manifest"))
    return spark_read_manifest(lines.sparkSession, out_dir)


def spark_read_manifest(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(join_path(out_dir, "manifest"))
