"""Jobs over bucket listings and whole tables: routing, name and size checks, gap detection, migration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampType

from eventloom.operators.trace import trace_archives
from eventloom.schemas import FLAT_COLUMNS
from eventloom.session import ensure_utc, work_dir
from eventloom.sources import listing as LS
from eventloom.sources import tables as T
from eventloom.sources.warehouse import write_partitioned


def _listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return T.file_listing(spark, tables_dir)


def route_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LS.route_files(_listing(spark, tables_dir))


def validate_file_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LS.validate_file_names(_listing(spark, tables_dir))


def gate_file_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size gate over the landing objects the router accepts."""
    listing = _listing(spark, tables_dir)
    accepted = LS.route_files(listing).where((F.col("stage") == "landing") & F.col("accepted"))
    return LS.gate_file_size(listing.join(accepted.select("bucket", "name"), ["bucket", "name"], "left_semi"), 150)


def missing_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LS.missing_hours(_listing(spark, tables_dir), "2024-06-01T00:00:00Z", "2024-06-28T23:00:00Z")


def trace_archive_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each hourly archive of the month stopped on its way to the event table."""
    listing = _listing(spark, tables_dir)
    return trace_archives(listing, T.pipeline_logs(spark, tables_dir), T.loaded_events(spark, tables_dir), "2024-06-01T00:00:00Z", "2024-06-28T23:00:00Z")


class RowCountMismatch(RuntimeError):
    """A copied table does not hold as many rows as its source."""


def migrate_events(spark: SparkSession, events: DataFrame, target: str, defaults: dict | None = None) -> DataFrame:
    """Copy the event table into the wider storage schema and verify that no row was lost.

    Adds ``event_date`` (UTC day of ``created_at``), ``source_hour`` and
    ``source_file``; the new columns take the constants in ``defaults`` or
    NULL.  The copy is partitioned by ``event_date``.
    """
    values = defaults or {}
    wide = events.select(
        *FLAT_COLUMNS,
        F.to_date("created_at").alias("event_date"),
        F.lit(values.get("source_hour")).cast(TimestampType()).alias("source_hour"),
        F.lit(values.get("source_file")).cast(StringType()).alias("source_file"),
    )
    write_partitioned(wide, target, ["event_date"], mode="errorifexists")
    copied = spark.read.parquet(target)
    source_rows, target_rows = events.count(), copied.count()
    if source_rows != target_rows:
        raise RowCountMismatch(f"migration copied {target_rows} of {source_rows} rows")
    return copied.select(*FLAT_COLUMNS, "event_date", "source_hour", "source_file")


def migrate_event_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return migrate_events(spark, T.loaded_events(spark, tables_dir), work_dir(spark, "events-wide"))


ROUTE_FILES_SQL = """
SELECT bucket, name, stage, reason IS NULL AS accepted, reason FROM (
  SELECT bucket, name,
         CASE WHEN bucket = 'dev-evarchive-landing' THEN 'landing' ELSE 'staging' END AS stage,
         CASE WHEN bucket = 'dev-evarchive-landing' THEN
              CASE WHEN NOT starts_with(name, 'activity-archive/') THEN 'path_not_matching'
                   WHEN NOT suffix(name, '.json.gz') THEN 'extension_not_matching'
                   WHEN NOT contains(name, '/raw/') THEN 'subdirectory_not_matching' END
         ELSE CASE WHEN NOT suffix(name, '.ndjson.gz') THEN 'invalid_extension'
                   WHEN NOT starts_with(name, 'processed/') THEN 'invalid_prefix' END END AS reason
  FROM file_listing WHERE bucket IN ('dev-evarchive-landing', 'dev-evarchive-staging'))
"""

MISSING_HOURS_SQL = """
SELECT hour, strftime(hour AT TIME ZONE 'UTC', '%Y-%m-%d-') || CAST(hour(hour AT TIME ZONE 'UTC') AS VARCHAR) || '.json.gz'
       AS file_name
FROM (SELECT unnest(generate_series(TIMESTAMPTZ '2024-06-01 00:00:00+00', TIMESTAMPTZ '2024-06-28 23:00:00+00',
                                    INTERVAL 1 HOUR)) AS hour)
WHERE 'activity-archive/raw/' || strftime(hour AT TIME ZONE 'UTC', '%Y-%m-%d-')
      || CAST(hour(hour AT TIME ZONE 'UTC') AS VARCHAR) || '.json.gz'
      NOT IN (SELECT name FROM file_listing WHERE bucket = 'dev-evarchive-landing')
"""

TRACE_ARCHIVE_HOURS_SQL = r"""
WITH hours AS (SELECT unnest(generate_series(TIMESTAMPTZ '2024-06-01 00:00:00+00', TIMESTAMPTZ '2024-06-28 23:00:00+00', INTERVAL 1 HOUR)) AS hour),
named AS (SELECT hour, strftime(hour, '%Y-%m-%d-%-H') AS stem FROM hours),
runs AS (
  SELECT regexp_extract(textPayload, 'Completed ([^:]*):', 1) AS file_name, "timestamp" AS logged_at, insert_id,
         TRY_CAST(regexp_extract(textPayload, '([0-9]+) out,', 1) AS BIGINT) AS records_out
  FROM pipeline_logs
  WHERE log_name = 'stderr' AND contains(textPayload, 'Completed') AND textPayload LIKE '%in,%out,%errors%'),
traced AS (
  SELECT hour, stem || '.json.gz' AS file_name,
         EXISTS (FROM file_listing WHERE bucket = 'dev-evarchive-landing' AND name = 'activity-archive/raw/' || stem || '.json.gz') AS landed,
         (SELECT count(*) FROM runs WHERE runs.file_name = stem || '.json.gz') AS processing_runs,
         (SELECT arg_max({'n': records_out}, {'a': logged_at, 'i': insert_id}).n FROM runs WHERE runs.file_name = stem || '.json.gz') AS records_out,
         (SELECT count(*) FROM file_listing WHERE bucket = 'dev-evarchive-staging'
            AND starts_with(name, 'processed/' || stem || '-chunk-') AND regexp_full_match(name, '.*-chunk-[0-9]{3,}[.]ndjson[.]gz')) AS staged_files,
         (SELECT count(*) FROM loaded_events WHERE date_trunc('hour', created_at) = hour) AS table_rows
  FROM named)
SELECT *, CASE WHEN NOT landed THEN 'download' WHEN processing_runs = 0 THEN 'processing' WHEN staged_files = 0 THEN 'staging'
               WHEN table_rows = 0 THEN 'load' END AS stopped_at
FROM traced
"""
