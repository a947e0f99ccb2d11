"""Object listings of the landing and staging buckets: routing, name and size checks, and gap detection.

A listing is any DataFrame of ``bucket, name, size, updated`` rows, such as a
cloud inventory export or ``spark.read.format('binaryFile')`` without its
``content`` column.  All checks are column expressions; nothing is read from
the objects themselves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions.text import base_name
from eventloom.functions.time import ts_lit

LANDING_BUCKET = "dev-evarchive-landing"
STAGING_BUCKET = "dev-evarchive-staging"
LANDING_PREFIX = "activity-archive/"
RAW_PREFIX = "activity-archive/raw/"

# Base name of an hourly archive; the hour is not zero-padded but may be.
ARCHIVE_NAME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})-([0-9]{1,2})[.]json[.]gz$"


def _first_failure(checks: list[tuple]) -> F.Column:
    reason = None
    for ok, name in checks:
        reason = F.when(~ok, F.lit(name)) if reason is None else reason.when(~ok, F.lit(name))
    return reason


def route_files(
    listing: DataFrame,
    landing_bucket: str = LANDING_BUCKET,
    staging_bucket: str = STAGING_BUCKET,
    landing_prefix: str = LANDING_PREFIX,
) -> DataFrame:
    """Decide whether the processor (landing) or the loader (staging) takes each object.

    ``reason`` names the first path rule the object fails; ``accepted`` is
    true exactly when there is none.  Case-sensitive, nothing trimmed.
    """
    name = F.col("name")
    landing = _first_failure(
        [
            (name.startswith(landing_prefix), "path_not_matching"),
            (name.endswith(".json.gz"), "extension_not_matching"),
            (name.contains("/raw/"), "subdirectory_not_matching"),
        ]
    )
    staging = _first_failure(
        [(name.endswith(".ndjson.gz"), "invalid_extension"), (name.startswith("processed/"), "invalid_prefix")]
    )
    stage = F.when(F.col("bucket") == landing_bucket, "landing").when(F.col("bucket") == staging_bucket, "staging")
    routed = listing.withColumn("stage", stage).where(F.col("stage").isNotNull())
    reason = F.when(F.col("stage") == "landing", landing).otherwise(staging)
    return routed.select("bucket", "name", "stage", reason.alias("reason")).select(
        "bucket", "name", "stage", F.col("reason").isNull().alias("accepted"), "reason"
    )


def validate_file_names(listing: DataFrame, landing_bucket: str = LANDING_BUCKET) -> DataFrame:
    """Check each landing object's base name against the hourly naming pattern and date ranges.

    Shape checks stop at the first failure; range checks are all collected.
    ``file_hour`` is the covered UTC hour for valid names of real dates.
    """
    name = base_name(F.col("name"))
    rows = listing.where(F.col("bucket") == landing_bucket).select("name", name.alias("base_name"))
    b = F.col("base_name")
    shape = _first_failure(
        [(b.endswith(".gz"), "not_gz"), (b.endswith(".json.gz"), "not_json_gz"), (b.rlike(ARCHIVE_NAME), "bad_pattern")]
    )
    part = [F.regexp_extract(b, ARCHIVE_NAME, i).try_cast("int") for i in (1, 2, 3, 4)]
    year, month, day, hour = part
    ranges = [
        F.when(~year.between(2011, 2100), F.lit("invalid_year")),
        F.when(~month.between(1, 12), F.lit("invalid_month")),
        F.when(~day.between(1, 31), F.lit("invalid_day")),
        F.when(~hour.between(0, 23), F.lit("invalid_hour")),
    ]
    errors = F.when(shape.isNotNull(), F.array(shape)).otherwise(F.array_compact(F.array(*ranges)))
    checked = rows.withColumn("errors", errors).withColumn("is_valid", F.size("errors") == 0)
    file_hour = F.when(
        F.col("is_valid"),
        F.try_make_timestamp(year, month, day, hour, F.lit(0), F.lit(0), F.lit("UTC")),
    )
    return checked.select("name", "base_name", "is_valid", "errors", file_hour.alias("file_hour"))


def gate_file_size(routed_landing: DataFrame, max_mb: float = 150) -> DataFrame:
    """Size in MiB and whether it is strictly above the limit (NULL size gives NULL)."""
    size_mb = F.col("size") / F.lit(1048576.0)
    return routed_landing.select("name", "size", size_mb.alias("size_mb"), (size_mb > F.lit(float(max_mb))).alias("rejected"))


def expected_archives(spark: SparkSession, start: dt.datetime | str, end: dt.datetime | str) -> DataFrame:
    """Every hour from ``start`` to ``end``, both included, and the name of its archive."""
    hours = spark.range(1).select(F.explode(F.sequence(ts_lit(start), ts_lit(end), F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    return hours.withColumn("file_name", F.concat(F.date_format("hour", "yyyy-MM-dd-H"), F.lit(".json.gz")))


def missing_hours(
    listing: DataFrame,
    start: dt.datetime | str,
    end: dt.datetime | str,
    landing_bucket: str = LANDING_BUCKET,
    raw_prefix: str = RAW_PREFIX,
) -> DataFrame:
    """Every hour from ``start`` to ``end`` (both included) whose archive is absent, as the backfill list.

    The expected name uses the unpadded hour, so padded or temporary names do
    not count as present.  The hour range is generated by Spark and anti-joined
    with the listing.
    """
    expected = expected_archives(listing.sparkSession, start, end).withColumn("_object", F.concat(F.lit(raw_prefix), F.col("file_name")))
    present = listing.where(F.col("bucket") == landing_bucket).select(F.col("name").alias("_object"))
    return expected.join(present, "_object", "left_anti").select("hour", "file_name")
