"""Reading the warehouse and operational tables from a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.schemas import PIPELINE_LOG
from eventloom.session import join_path, path_exists


def table_path(tables_dir: str, name: str) -> str:
    base = tables_dir.rstrip("/")
    if "://" in base:
        return f"{base}/{name}.parquet"
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (``<tables_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(tables_dir, name))


def loaded_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "loaded_events")


def archive_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "archive_lines")


def file_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "file_listing")


def pipeline_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pipeline_logs")


def union_logs(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    """Rows of the named log tables under ``folder`` as one table, with the table's name as ``log_name``.

    Logs are exported to a table that is created with its first entry.  A table that does
    not exist yet adds no rows, and a column that a table lacks is NULL.
    """
    out = spark.createDataFrame([], PIPELINE_LOG)
    for name in names:
        path = join_path(folder, name)
        if path_exists(spark, path):
            rows = spark.read.parquet(path).withColumn("log_name", F.lit(name))
            out = out.unionByName(rows, allowMissingColumns=True)
    return out.select(*PIPELINE_LOG.names)


def load_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "load_jobs")


def dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dead_letters")


def forum_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "forum_items")


def forum_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "forum_users")


def domain_suffixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "domain_suffixes")
