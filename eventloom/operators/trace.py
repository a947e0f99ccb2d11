"""Following archives through the pipeline's stages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.functions.time import to_instant, ts_lit, utc_hour
from eventloom.operators.logs import processing_summary
from eventloom.sources.listing import STAGING_BUCKET, expected_archives, missing_hours

STAGED = r"^processed/(.*)-chunk-[0-9]{3,}\.ndjson\.gz\z"


def trace_archives(listing: DataFrame, logs: DataFrame, events: DataFrame, start: dt.datetime | str, end: dt.datetime | str) -> DataFrame:
    """What each stage has to show for every hour from ``start`` to ``end``, and the first stage with nothing.

    A later stage may hold data although an earlier one does not, as after a manual load.
    Each source is counted by file or hour before it is joined.
    """
    absent = missing_hours(listing, start, end).select("hour", F.lit(False).alias("landed"))
    latest = F.struct("timestamp_ist", "insert_id")
    runs = processing_summary(logs).groupBy("file_name").agg(F.count(F.lit(1)).alias("processing_runs"), F.max_by("records_out", latest).alias("records_out"))
    staged = listing.where((F.col("bucket") == STAGING_BUCKET) & F.col("name").rlike(STAGED))
    staged = staged.groupBy(F.concat(F.regexp_extract("name", STAGED, 1), F.lit(".json.gz")).alias("file_name")).agg(F.count(F.lit(1)).alias("staged_files"))
    rows = events.where((F.col("created_at") >= ts_lit(start)) & (F.col("created_at") < ts_lit(to_instant(end) + dt.timedelta(hours=1))))
    rows = rows.groupBy(utc_hour(F.col("created_at")).alias("hour")).agg(F.count(F.lit(1)).alias("table_rows"))
    traced = expected_archives(listing.sparkSession, start, end).join(absent, "hour", "left").join(runs, "file_name", "left").join(staged, "file_name", "left").join(rows, "hour", "left")
    traced = traced.fillna(True, ["landed"]).fillna(0, ["processing_runs", "staged_files", "table_rows"])
    stopped = (
        F.when(~F.col("landed"), "download")
        .when(F.col("processing_runs") == 0, "processing")
        .when(F.col("staged_files") == 0, "staging")
        .when(F.col("table_rows") == 0, "load")
    )
    return traced.select("hour", "file_name", "landed", "processing_runs", "records_out", "staged_files", "table_rows", stopped.alias("stopped_at"))
