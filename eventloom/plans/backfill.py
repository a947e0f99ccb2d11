"""Backfill: load just the archive hours that the event table lacks, from their gzip files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions.text import base_name
from eventloom.functions.time import utc_hour
from eventloom.plans.ingest import INGESTED_SCHEMA, IngestPaths, ingest_archives, read_ingested_events
from eventloom.session import path_exists
from eventloom.sources.archive import read_archive_files
from eventloom.sources.listing import LANDING_BUCKET, validate_file_names
from eventloom.sources.warehouse import of_files, on_days, stored_rows


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Paths, sizes and times of the files under a folder; their content isn't read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select(F.lit(LANDING_BUCKET).alias("bucket"), F.col("path").alias("name"), F.col("length").alias("size"), F.col("modificationTime").alias("updated"))


def due_archives(listing: DataFrame, events: DataFrame | None) -> DataFrame:
    """Archives (``name``, ``base_name``, ``file_hour``) of hours in which no event of the table was created.

    Only the days that the listed files cover are looked up in the table.
    """
    hourly = validate_file_names(listing).where(F.col("file_hour").isNotNull()).select("name", "base_name", "file_hour")
    if events is None:
        return hourly
    events = on_days(events, "event_date", hourly.select(F.to_date("file_hour").alias("event_date")))
    return hourly.join(events.select(utc_hour(F.col("created_at")).alias("file_hour")).distinct(), "file_hour", "left_anti")


def backfill_archives(spark: SparkSession, landing: str, paths: IngestPaths, as_of: dt.datetime | str) -> DataFrame:
    """Ingest the due archives under ``landing`` by path, and return the rows that the event table now has from them.

    Rows, rejects and the audit of a file replace those of an earlier run, so a second run
    changes nothing.
    """
    events = stored_rows(spark, paths.events) if path_exists(spark, paths.events) else None
    due = [r.name for r in due_archives(landed_files(spark, landing), events).select("name").collect()]  # one for each missing hour
    if not due:
        return spark.createDataFrame([], INGESTED_SCHEMA)
    ingest_archives(spark, read_archive_files(spark, due), paths, as_of)
    files = spark.createDataFrame([(name,) for name in due], "name string").select(base_name(F.col("name")).alias("source_file"))
    return of_files(read_ingested_events(spark, paths.events), files)
