"""Keeping stored tables current: keyed merges into the event table and rollup refreshes.

Both rewrite only the day partitions that new rows touch.  The touched days
are collected, one value a day, and filter the partition column as literals,
so untouched days are neither read nor rewritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions.time import ts_lit, utc_hour
from eventloom.operators.dedup import latest_per_key, newest_version_order
from eventloom.operators.dimensions import entities, newest_entities
from eventloom.operators.marts import repo_daily_stats, summarize_hours
from eventloom.schemas import FLAT_COLUMNS
from eventloom.session import materialize, path_exists
from eventloom.sources.warehouse import of_files, on_days, replace_events, stored_rows, with_emptied, with_event_date, write_events, write_partitioned


def upsert_events(spark: SparkSession, table_path: str, updates: DataFrame) -> DataFrame:
    """Merge flat events into a keyed event table partitioned by ``event_date``; the newest version wins.

    The touched dates are the updates' dates and the dates of stored copies of
    the same ids.  Those partitions are rebuilt from their stored rows plus the
    updates, one row per id, and replaced; merging the same updates again
    changes nothing.  Rows with NULL ``event_id`` are dropped.
    """
    table = spark.read.parquet(table_path)
    new = materialize(with_event_date(updates.where(F.col("event_id").isNotNull()).select(*FLAT_COLUMNS)), "updates")
    old_dates = table.join(new, "event_id", "left_semi").select("event_date")
    current = on_days(table, "event_date", new.select("event_date").unionByName(old_dates))
    both = current.where(F.col("event_id").isNotNull()).select(*new.columns).unionByName(new)
    merged = materialize(latest_per_key(both, ["event_id"], newest_version_order()), "merged")
    write_partitioned(with_emptied(merged, current, ["event_date"]), table_path, ["event_date"], cluster_by=["event_type"])
    return spark.read.parquet(table_path).where(F.col("event_id").isNotNull())


def store_rollup(rollup: DataFrame, path: str) -> None:
    """Store a daily rollup partitioned by ``day``, replacing the days it holds."""
    write_partitioned(rollup, path, ["day"])


def read_rollup(spark: SparkSession, path: str) -> DataFrame:
    """A stored daily rollup, its day first."""
    rollup = spark.read.parquet(path).where(F.col("total_events").isNotNull())
    return rollup.select("day", *[c for c in rollup.columns if c != "day"])


def refresh_repo_rollup(
    spark: SparkSession, events_path: str, rollup_path: str, new_events: DataFrame, exact: bool = True
) -> DataFrame:
    """Put new events into the event table and recompute the rollup's changed days.

    The events replace those of their source files, so a run that is tried again adds
    none twice.  Late events land in their own event day, so a late file changes an old
    day, and only that day is recomputed.
    """
    staged = materialize(with_event_date(new_events.select("source_file", *FLAT_COLUMNS)), "new-events")
    days = materialize(replace_events(spark, staged, staged, events_path), "days")
    rollup = repo_daily_stats(on_days(stored_rows(spark, events_path), "event_date", days), exact=exact)
    before = on_days(spark.read.parquet(rollup_path), "day", days.select(F.col("event_date").alias("day")))
    store_rollup(with_emptied(materialize(rollup, "rollup"), before, ["day"]), rollup_path)
    return read_rollup(spark, rollup_path)


def store_hours(spark: SparkSession, summary: DataFrame, hours: DataFrame, path: str) -> None:
    """Replace the rows of the given hours in a stored summary; all other hours keep theirs.

    The summary is partitioned by day, and only the days of those hours are read and
    rewritten.
    """
    day = F.to_date("hour").alias("day")
    rows = summary.select("*", day)
    if path_exists(spark, path):
        stored = on_days(spark.read.schema(rows.schema).parquet(path), "day", hours.select(day))
        others = stored.where(F.col("hour").isNotNull()).join(hours, "hour", "left_anti")
        rows = with_emptied(others.unionByName(rows), stored, ["day"])
    write_partitioned(materialize(rows, "hours"), path, ["day"])


def read_hours(spark: SparkSession, path: str) -> DataFrame:
    """A summary as kept by ``store_hours``."""
    return spark.read.parquet(path).where(F.col("hour").isNotNull()).drop("day")


def refresh_hourly_summary(spark: SparkSession, events_path: str, summary_path: str, new_events: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Put new events into the event table and recompute every hour that they change, whole and however old.

    Changed hours are those of the new events and of the rows that they replace.
    """
    staged = materialize(with_event_date(new_events.select("source_file", *FLAT_COLUMNS)), "new-events")
    touched = staged.select("created_at")
    if path_exists(spark, events_path):
        touched = touched.unionByName(of_files(stored_rows(spark, events_path), staged).select("created_at"))
    hours = materialize(touched.select(utc_hour(F.col("created_at")).alias("hour")).distinct(), "changed-hours")
    replace_events(spark, staged, staged, events_path)
    events = on_days(stored_rows(spark, events_path), "event_date", hours.select(F.to_date("hour").alias("event_date")))
    changed = events.withColumn("hour", utc_hour(F.col("created_at"))).join(hours, "hour", "left_semi")
    store_hours(spark, summarize_hours(changed).withColumn("etl_processed_at", ts_lit(as_of)), hours, summary_path)
    return read_hours(spark, summary_path)


def update_dimensions(spark: SparkSession, path: str, events: DataFrame, as_of: dt.datetime | str, buckets: int = 16) -> DataFrame:
    """Merge what new events tell into the stored tables of repositories and users, and return both.

    The tables are partitions by ``kind`` and a bucket of the id.  Only buckets with new
    events are read and rewritten, and each is replaced as a whole when the job commits, so
    a failed run leaves the tables as they were.
    """
    new = entities(events, as_of).withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int"))
    new = materialize(new, "entities")
    if path_exists(spark, path):
        stored = spark.read.schema(new.schema).parquet(path).join(F.broadcast(new.select("kind", "bucket").distinct()), ["kind", "bucket"], "left_semi")
        new = materialize(newest_entities(stored.unionByName(new)).withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int")), "merged")
    write_partitioned(new, path, ["kind", "bucket"])
    return spark.read.parquet(path).select("kind", "id", "name", "updated_at", "pushed_at", "default_branch", "last_updated")


def day_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows, data files and bytes of each day of an event table partitioned by ``event_date``."""
    table = spark.read.parquet(path)
    file = F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size")
    files = table.select("event_date", *file).groupBy("event_date", "file").agg(F.count(F.lit(1)).alias("n"), F.max("size").alias("size"))
    return files.groupBy("event_date").agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes"))


def compact_events(spark: SparkSession, path: str, target_bytes: int = 128 << 20) -> DataFrame:
    """Merge the files of every day that has more than its size needs, and report files before and after.

    Rows stay as they are, clustered by event type within a file.  The new files are written
    apart first and their rows counted; only then do they replace the day, so a run that fails
    leaves either the old files or the new ones.
    """
    before = materialize(day_files(spark, path).withColumn("needed", F.ceil(F.col("bytes") / target_bytes)), "day-files")
    due = before.where(F.col("files") > F.col("needed"))
    if due.count():
        rows = on_days(spark.read.parquet(path), "event_date", due).join(F.broadcast(due.select("event_date", "needed")), "event_date")
        staged = materialize(rows.withColumn("part", F.pmod(F.xxhash64("event_id", "created_at"), F.col("needed"))).drop("needed"), "compacted")
        changed = staged.groupBy("event_date").count().join(due, "event_date", "full").where(~F.col("count").eqNullSafe(F.col("row_count")))
        if changed.count():
            raise RuntimeError("rows were added or removed while their files were merged")
        merged = staged.repartition("event_date", "part").sortWithinPartitions("event_date", "event_type").drop("part")
        merged.write.partitionBy("event_date").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    after = day_files(spark, path).select("event_date", F.col("files").alias("files_after"))
    return before.join(after, "event_date").select("event_date", "row_count", F.col("files").alias("files_before"), "files_after")


def repair_events(spark: SparkSession, path: str, archived: DataFrame) -> DataFrame:
    """Add archived events that the event table lacks, each once, and report how complete every archive was before.

    ``archived`` has flat events with their ``source_file`` and ``line_no``; of an event's
    lines the first counts.  Stored rows stay as they are, and a second run adds nothing.
    """
    archived = materialize(archived.select("source_file", "line_no", *FLAT_COLUMNS), "archived")
    known = materialize(stored_rows(spark, path).select("event_id").where("event_id is not null").distinct(), "known-ids").withColumn("known", F.lit(True))
    events = archived.select("source_file", "event_id").distinct().join(known, "event_id", "left")
    report = events.groupBy("source_file").agg(F.count(F.lit(1)).alias("archived"), F.count("known").alias("loaded"))
    status = F.when(F.col("missing") == 0, "complete").when(F.col("loaded") == 0, "absent").otherwise("partial")
    report = materialize(report.withColumn("missing", F.col("archived") - F.col("loaded")).withColumn("status", status), "completeness")
    missing = latest_per_key(archived.join(known, "event_id", "left_anti"), ["event_id"], [F.col("source_file"), F.col("line_no")])
    write_events(missing.select("source_file", *FLAT_COLUMNS), path, mode="append")
    return report
