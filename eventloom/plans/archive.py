"""Jobs over raw archive lines: validation, projections, audits, profiles and the ingest itself.

``AS_OF`` is the processing time the jobs stamp and judge future events by;
it is a parameter, never the wall clock.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.operators import analytics as A
from eventloom.operators import dimensions as DIM
from eventloom.operators import flatten as FL
from eventloom.operators import profiling as P
from eventloom.operators import quarantine as Q
from eventloom.operators import validate as V
from eventloom.plans.ingest import IngestPaths, ingest_archives, process_landed_objects as process_objects
from eventloom.plans.ingest import read_ingested_events
from eventloom.schemas import FLAT_COLUMNS
from eventloom.session import ensure_utc, join_path, materialize, work_dir
from eventloom.sources import staging as S
from eventloom.sources import tables as T

AS_OF = "2024-06-29T00:00:00Z"
log = logging.getLogger(__name__)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return T.archive_lines(spark, tables_dir)


def checked_archive_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-blank archive line, parsed and judged as of ``AS_OF``."""
    return V.check_lines(_lines(spark, tables_dir), AS_OF)


def validate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.validate_events(_lines(spark, tables_dir), AS_OF)


def flatten_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FL.flatten_events(checked_archive_lines(spark, tables_dir), AS_OF)


def widen_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FL.widen_events(checked_archive_lines(spark, tables_dir), AS_OF)


def extract_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits listed in the archives' push events."""
    return FL.extract_commits(checked_archive_lines(spark, tables_dir))


def lenient_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FL.lenient_projection(_lines(spark, tables_dir), AS_OF)


def file_run_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.file_run_stats(checked_archive_lines(spark, tables_dir))


def validation_rule_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.validation_rule_counts(checked_archive_lines(spark, tables_dir))


def coercion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.coercion_counts(_lines(spark, tables_dir))


def unknown_event_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.unknown_event_types(checked_archive_lines(spark, tables_dir))


def quarantine_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dead letters for every rejected line, appended to a fresh quarantine table and read back."""
    letters = Q.quarantine_rejects(checked_archive_lines(spark, tables_dir), AS_OF)
    path = work_dir(spark, "quarantine")
    letters.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def field_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.field_presence(_lines(spark, tables_dir))


def key_type_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.key_type_profile(_lines(spark, tables_dir))


def schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.schema_drift(_lines(spark, tables_dir))


def raw_distinct_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.raw_distinct_profile(_lines(spark, tables_dir))


def archive_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.archive_audit(_lines(spark, tables_dir))


def reconcile_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One day of the loaded table against the same day's landing archives, by distinct counts per field."""
    lines = _lines(spark, tables_dir).where(F.col("source_file").startswith("2024-06-20-"))
    events = A.on_day(T.loaded_events(spark, tables_dir), "2024-06-20")
    table_side = A.distinct_profile(events, [c for c in FLAT_COLUMNS if c != "payload_issue_labels"])
    result = materialize(P.reconcile_counts(table_side, P.raw_distinct_profile(lines)), "reconciliation")
    for row in result.groupBy("status").count().orderBy("status").collect():
        log.info("distinct counts of fields, %s: %d", row["status"], row["count"])
    return result


def largest_pushes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.largest_pushes(FL.widen_events(checked_archive_lines(spark, tables_dir), AS_OF), "2024-06-24")


def pull_request_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pull request from opening to merging."""
    return A.pull_request_lifecycle(FL.widen_events(checked_archive_lines(spark, tables_dir), AS_OF))


def release_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pull requests by the release that first had them."""
    return A.release_changelog(FL.widen_events(checked_archive_lines(spark, tables_dir), AS_OF))


def pr_merge_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.pr_merge_rate(FL.widen_events(checked_archive_lines(spark, tables_dir), AS_OF), AS_OF)


def refresh_repositories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repository dimension from the archives, upserted into a fresh table and read back."""
    fresh = DIM.refresh_repositories(FL.widen_events(checked_archive_lines(spark, tables_dir), AS_OF), AS_OF)
    return _upsert_dimension(spark, "repositories", fresh, ["repo_id"], DIM.KEPT_OF_REPOSITORIES)


def refresh_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User dimension from the archives, upserted into a fresh table and read back."""
    fresh = DIM.refresh_users(FL.widen_events(checked_archive_lines(spark, tables_dir), AS_OF), AS_OF)
    return _upsert_dimension(spark, "users", fresh, ["user_id"], DIM.KEPT_OF_USERS)


def _upsert_dimension(spark: SparkSession, name: str, fresh: DataFrame, keys: list[str], kept: list[str]) -> DataFrame:
    path = work_dir(spark, name)
    fresh.limit(0).write.parquet(path)
    merged = DIM.upsert_by_key(spark.read.parquet(path), fresh, keys, "updated_at", kept)
    merged.write.mode("overwrite").parquet(path + "-v1")
    return spark.read.parquet(path + "-v1")


def hourly_archive_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the hourly job over every archive and return the rows it wrote to the event table."""
    root = work_dir(spark, "ingest")
    paths = IngestPaths(
        events=join_path(root, "events"),
        quarantine=join_path(root, "quarantine"),
        audit=join_path(root, "audit"),
        staged=join_path(root, "staged"),
    )
    ingest_archives(spark, _lines(spark, tables_dir), paths, AS_OF)
    table = read_ingested_events(spark, paths.events)
    return table.select("source_file", "line_no", *FLAT_COLUMNS, "event_date")


def process_landed_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route and check the objects landed since the start of the batch, and process the accepted archives."""
    root = work_dir(spark, "landed")
    paths = IngestPaths(
        events=join_path(root, "events"),
        quarantine=join_path(root, "quarantine"),
        audit=join_path(root, "audit"),
        staged=join_path(root, "staged"),
    )
    return process_objects(
        spark,
        T.file_listing(spark, tables_dir),
        lambda names: _lines(spark, tables_dir).where(F.col("source_file").isin([name.rsplit("/", 1)[-1] for name in names])),
        paths,
        AS_OF,
        batch_start="2024-06-20T00:00:00Z",
        max_mb=150,
    )


def split_large_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-chunk every archive into 10,000-line files and return the manifest."""
    return S.split_archives(_lines(spark, tables_dir), work_dir(spark, "chunks"), 10_000)


def write_staging_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write flattened valid events as staging files and read them back with their file names."""
    root = work_dir(spark, "staging")
    S.write_staging(FL.flatten_events(checked_archive_lines(spark, tables_dir), AS_OF), root)
    return S.read_staging(spark, root).drop("source_file")
