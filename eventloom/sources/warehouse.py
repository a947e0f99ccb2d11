"""Reading and writing the warehouse tables on plain Parquet.

The event table is partitioned by ``event_date`` (UTC day of ``created_at``)
and ``source_file`` (the archive a row came from), and sorted by
``event_type`` inside each file so row-group statistics skip types.  Writes
use dynamic partition overwrite: loading a file again replaces exactly the
partitions that file feeds, which makes loads idempotent per file.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, StringType, DateType

from eventloom.functions.time import date_lit, to_instant
from eventloom.schemas import FLAT_COLUMNS, FLAT_EVENT
from eventloom.session import materialize, path_exists

EVENT_PARTITIONS = ["event_date", "source_file"]


def with_event_date(events: DataFrame) -> DataFrame:
    return events.withColumn("event_date", F.to_date("created_at"))


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: list[str],
    cluster_by: list[str] | None = None,
    mode: str = "dynamic",
    max_records_per_file: int | None = None,
) -> None:
    """Write ``df`` partitioned by ``partition_by``, clustered inside files by ``cluster_by``.

    ``mode='dynamic'`` replaces only the partitions present in ``df``;
    ``'append'`` adds files.  A rebalance on the partition columns gives each
    partition few files, and adaptive execution splits a partition that is
    too large (a hot day) over several tasks.
    """
    out = df.hint("rebalance", *partition_by)
    if cluster_by:
        out = out.sortWithinPartitions(*partition_by, *cluster_by)
    writer = out.write.partitionBy(*partition_by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if mode == "dynamic":
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    else:
        writer.mode(mode).parquet(path)


def write_events(events: DataFrame, path: str, mode: str = "dynamic") -> None:
    """Write flat events (with ``source_file``) to the day-partitioned event table."""
    rows = events if "event_date" in events.columns else with_event_date(events)
    write_partitioned(rows, path, EVENT_PARTITIONS, cluster_by=["event_type"], mode=mode)


def event_table_schema(extra: list[StructField] | None = None) -> StructType:
    fields = list(FLAT_EVENT.fields) + (extra or [])
    fields += [StructField("event_date", DateType()), StructField("source_file", StringType())]
    return StructType(fields)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read the event table with its fixed schema (partition columns typed, not inferred)."""
    return spark.read.schema(event_table_schema()).parquet(path)


def stored_rows(spark: SparkSession, path: str) -> DataFrame:
    """An event table's rows, without those that only stand for an emptied partition."""
    return spark.read.parquet(path).where(F.col("event_type").isNotNull())


def table_name(prefix: str) -> str:
    """A fresh catalog table name."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def save_partitioned_table(df: DataFrame, name: str, partition_by: list[str]) -> str:
    """Save rows as a table that the catalog manages, so that dropping a partition deletes its files."""
    df.hint("rebalance", *partition_by).write.partitionBy(*partition_by).format("parquet").saveAsTable(name)
    return name


def expired_dates(events: DataFrame, as_of: dt.datetime | str, days: int) -> DataFrame:
    """Rows per ``event_date`` and whether the date is past retention (``event_date + days < date(as_of)``).

    ``days = 0`` disables expiry.
    """
    today = to_instant(as_of).date()
    counts = events.groupBy("event_date").agg(F.count(F.lit(1)).alias("rows"))
    expired = F.lit(False) if days == 0 else (F.date_add("event_date", days) < date_lit(today))
    return counts.withColumn("expired", F.coalesce(expired, F.lit(False)))


def expire_partitions(spark: SparkSession, table: str, as_of: dt.datetime | str, days: int) -> DataFrame:
    """Drop the catalog table's day partitions older than the retention window, with their files.

    Returns the per-date report computed before the drop.  The list of
    expired dates is one value per day, so bringing it to the driver to issue
    the drops is bounded by the table's age, not its size.
    """
    report = materialize(expired_dates(spark.table(table), as_of, days), "expired")
    for row in report.where("expired").select("event_date").collect():
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (event_date = DATE'{row.event_date.isoformat()}')")
    return report


def flat_only(df: DataFrame) -> DataFrame:
    return df.select(*FLAT_COLUMNS)


def archive_date(source_file) -> F.Column:
    """UTC date an archive covers, from its name (``YYYY-MM-DD-H.json.gz``); NULL for other names."""
    return F.regexp_extract(source_file, r"^([0-9]{4}-[0-9]{2}-[0-9]{2})-", 1).try_cast("date")


def on_days(table: DataFrame, name: str, days: DataFrame) -> DataFrame:
    """The table's rows on the given days, NULL included.

    The days (one value each) become literals, so only their partitions are read.
    """
    values = [r[0] for r in days.select(name).distinct().collect()]
    known = F.col(name).isin([v for v in values if v is not None])
    return table.where((F.col(name).isNull() & F.lit(None in values)) | known)


def of_files(table: DataFrame, files: DataFrame) -> DataFrame:
    """The table's rows from the given source files.

    The names (one for each file of a run) become literals, so only those files' partitions are read.
    """
    return table.where(F.col("source_file").isin([r.source_file for r in files.select("source_file").distinct().collect()]))


def with_emptied(rows: DataFrame, stored: DataFrame, partition_by: list[str]) -> DataFrame:
    """``rows`` and one row of NULLs for each partition of ``stored`` that ``rows`` leaves without any.

    Spark replaces only the partitions it writes, so a partition whose rows are all gone is replaced
    by such a row, which the table's readers leave out.
    """
    emptied = stored.select(*partition_by).distinct().subtract(rows.select(*partition_by))
    return rows.unionByName(materialize(emptied, "emptied"), allowMissingColumns=True)


def replace_events(spark: SparkSession, events: DataFrame, files: DataFrame, path: str) -> DataFrame:
    """Replace all rows that the given source files have in the event table, and return the days that this changes."""
    events = events if "event_date" in events.columns else with_event_date(events)
    if path_exists(spark, path):
        events = with_emptied(events, of_files(spark.read.schema(events.schema).parquet(path), files), EVENT_PARTITIONS)
    write_events(events, path)
    return events.select("event_date").distinct()


def replace_file_rows(spark: SparkSession, rows: DataFrame, files: DataFrame, path: str) -> None:
    """Replace every row of the given source files in a table partitioned by ``archive_date``.

    Only the archive days of those files are rewritten; other files' rows are kept, and a
    file's old rows go even when the new run gives it none.
    """
    day = archive_date(F.col("source_file"))
    merged = rows.withColumn("archive_date", day)
    if path_exists(spark, path):
        stored = spark.read.schema(merged.schema).parquet(path)  # a table without rows has no files to tell its columns
        stored = on_days(stored, "archive_date", files.select(day.alias("archive_date")))
        others = stored.where(F.col("source_file").isNotNull()).join(files, "source_file", "left_anti")
        merged = with_emptied(others.unionByName(merged), stored, ["archive_date"])
    write_partitioned(materialize(merged, "replace"), path, ["archive_date"])


def read_file_rows(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of a table that ``replace_file_rows`` keeps."""
    return spark.read.schema(schema).parquet(path).where(F.col("source_file").isNotNull()).select(*schema.names)
