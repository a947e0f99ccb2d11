"""File checks, staging round trips and table maintenance: idempotence and equality with a full recompute."""

import datetime as dt
import gzip
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventloom.operators import flatten as FL
from eventloom.operators import validate as V
from eventloom.operators.dedup import latest_per_key, newest_version_order
from eventloom.operators.marts import repo_daily_stats
from eventloom.plans import files
from eventloom.plans.maintenance import refresh_repo_rollup, store_rollup, upsert_events
from eventloom.schemas import FLAT_COLUMNS
from eventloom.sources import listing as LS
from eventloom.sources import staging as S
from eventloom.sources.warehouse import expire_partitions, save_partitioned_table, table_name, write_events, write_partitioned
from tests.conftest import tables
from tests.helpers import rows_of, same_rows

AS_OF = "2024-06-29T00:00:00Z"


def listing(spark, rows):
    return spark.createDataFrame(
        [(b, n, s, dt.datetime(2024, 6, 20)) for b, n, s in rows], "bucket string, name string, size bigint, updated timestamp"
    )


def test_file_name_checks(spark):
    names = [
        "2025-01-15-4.json.gz",
        "2025-01-15-04.json.gz",
        "2025-02-31-0.json.gz",
        "2010-13-32-24.json.gz",
        "x.json",
        "x.json.zip.gz",
        "2025-1-15-4.json.gz",
    ]
    df = listing(spark, [(LS.LANDING_BUCKET, f"activity-archive/raw/{n}", 1) for n in names])
    got = {r.base_name: (r.is_valid, list(r.errors), r.file_hour) for r in LS.validate_file_names(df).collect()}
    hour = dt.datetime(2025, 1, 15, 4)
    assert got["2025-01-15-4.json.gz"] == (True, [], hour)
    assert got["2025-01-15-04.json.gz"] == (True, [], hour)
    assert got["2025-02-31-0.json.gz"] == (True, [], None)
    assert got["2010-13-32-24.json.gz"] == (False, ["invalid_year", "invalid_month", "invalid_day", "invalid_hour"], None)
    assert got["x.json"] == (False, ["not_gz"], None)
    assert got["x.json.zip.gz"] == (False, ["not_json_gz"], None)
    assert got["2025-1-15-4.json.gz"] == (False, ["bad_pattern"], None)


def test_routing_and_size_gate(spark):
    mib = 1048576
    df = listing(
        spark,
        [
            (LS.LANDING_BUCKET, "activity-archive/raw/2024-06-01-0.json.gz", 150 * mib),
            (LS.LANDING_BUCKET, "activity-archive/raw/2024-06-01-1.json.gz", 150 * mib + 1),
            (LS.LANDING_BUCKET, "activity-archive/raw/2024-06-01-2.json.gz", None),
            (LS.LANDING_BUCKET, "activity-archive/2024-06-01-3.json.gz", 1),
            (LS.LANDING_BUCKET, " activity-archive/raw/2024-06-01-4.json.gz", 1),
            (LS.LANDING_BUCKET, "Activity-archive/raw/2024-06-01-5.json.gz", 1),
            (LS.STAGING_BUCKET, "processed/2024-06-01-0-chunk-000.ndjson.gz", 1),
            (LS.STAGING_BUCKET, "tmp/2024-06-01-0-chunk-000.ndjson.gz", 1),
            (LS.STAGING_BUCKET, "processed/2024-06-01-0-chunk-000.json", 1),
            ("other-bucket", "x", 1),
        ],
    )
    routed = {r.name: r.reason for r in LS.route_files(df).collect()}
    assert routed == {
        "activity-archive/raw/2024-06-01-0.json.gz": None,
        "activity-archive/raw/2024-06-01-1.json.gz": None,
        "activity-archive/raw/2024-06-01-2.json.gz": None,
        "activity-archive/2024-06-01-3.json.gz": "subdirectory_not_matching",
        " activity-archive/raw/2024-06-01-4.json.gz": "path_not_matching",
        "Activity-archive/raw/2024-06-01-5.json.gz": "path_not_matching",
        "processed/2024-06-01-0-chunk-000.ndjson.gz": None,
        "tmp/2024-06-01-0-chunk-000.ndjson.gz": "invalid_prefix",
        "processed/2024-06-01-0-chunk-000.json": "invalid_extension",
    }
    gated = {r.name: r.rejected for r in LS.gate_file_size(df.where(F.col("bucket") == LS.LANDING_BUCKET), 150).collect()}
    assert gated["activity-archive/raw/2024-06-01-0.json.gz"] is False
    assert gated["activity-archive/raw/2024-06-01-1.json.gz"] is True
    assert gated["activity-archive/raw/2024-06-01-2.json.gz"] is None


def test_missing_hours_uses_unpadded_names(spark):
    df = listing(
        spark,
        [
            (LS.LANDING_BUCKET, "activity-archive/raw/2024-06-05-3.json.gz", 1),
            (LS.LANDING_BUCKET, "activity-archive/raw/2024-06-05-04.json.gz", 1),
            (LS.LANDING_BUCKET, "activity-archive/raw/2024-06-05-5.json.gz.tmp", 1),
        ],
    )
    got = [r.file_name for r in LS.missing_hours(df, "2024-06-05T03:00:00Z", "2024-06-05T05:00:00Z").orderBy("hour").collect()]
    assert got == ["2024-06-05-4.json.gz", "2024-06-05-5.json.gz"]


def small_events(spark, scale="sf0.01"):
    lines = spark.read.parquet(os.path.join(tables(scale), "archive_lines.parquet"))
    return FL.flatten_events(V.check_lines(lines, AS_OF), AS_OF)


def test_staging_round_trip(spark, tmp_path):
    events = small_events(spark)
    root = str(tmp_path / "bucket")
    S.write_staging(events, root, rows_per_file=7)
    staged_dir = os.path.join(root, "processed")
    names = sorted(os.listdir(staged_dir))
    data = [n for n in names if n.endswith(".ndjson.gz")]
    assert data and all(n.rsplit("-chunk-", 1)[1][:3].isdigit() for n in data)
    for name in data[:20]:
        with gzip.open(os.path.join(staged_dir, name), "rt", encoding="utf-8") as fh:
            records = [json.loads(x) for x in fh]
        assert 0 < len(records) <= 7
        assert set(records[0]) == set(FLAT_COLUMNS)
    back = S.read_staging(spark, root)
    assert same_rows(rows_of(back.select(*FLAT_COLUMNS)), rows_of(events.select(*FLAT_COLUMNS)))
    table = str(tmp_path / "events")
    first = rows_of(S.load_staged(spark, root, table))
    again = rows_of(S.load_staged(spark, root, table))
    assert same_rows(first, again)
    assert spark.read.parquet(table).count() == events.count()


def test_upsert_matches_full_merge_and_is_idempotent(spark, tmp_path):
    folder = tables("sf0.01")
    target = latest_per_key(
        spark.read.parquet(os.path.join(folder, "loaded_events.parquet")).where(F.col("event_id").isNotNull()),
        ["event_id"],
        newest_version_order(),
    ).withColumn("event_date", F.to_date("created_at"))
    path = str(tmp_path / "keyed")
    write_partitioned(target, path, ["event_date"], mode="errorifexists")
    updates = small_events(spark)
    once = rows_of(upsert_events(spark, path, updates).select(*FLAT_COLUMNS))
    twice = rows_of(upsert_events(spark, path, updates).select(*FLAT_COLUMNS))
    assert same_rows(once, twice)
    everything = spark.read.parquet(os.path.join(folder, "loaded_events.parquet")).select(*FLAT_COLUMNS).unionByName(
        updates.select(*FLAT_COLUMNS)
    )
    full = latest_per_key(everything.where(F.col("event_id").isNotNull()), ["event_id"], newest_version_order())
    assert len(once) == full.count()
    assert {r[0] for r in once} == {r.event_id for r in full.select("event_id").collect()}


def test_rollup_refresh_equals_recompute(spark, tmp_path):
    folder = tables("sf0.01")
    events = spark.read.parquet(os.path.join(folder, "loaded_events.parquet")).withColumn(
        "event_date", F.to_date("created_at")
    )
    events_path, rollup_path = str(tmp_path / "events"), str(tmp_path / "rollup")
    write_events(events.withColumn("source_file", F.lit(None).cast("string")), events_path)
    store_rollup(repo_daily_stats(spark.read.parquet(events_path), exact=True), rollup_path)
    new = small_events(spark)
    for _ in range(2):  # a run that is tried again adds no event twice
        refreshed = refresh_repo_rollup(spark, events_path, rollup_path, new, exact=True)
    everything = events.select(*FLAT_COLUMNS).unionByName(new.select(*FLAT_COLUMNS))
    full = repo_daily_stats(everything, exact=True)
    cols = ["day", "repo_name", "total_events", "pushes", "issues", "pull_requests", "stars", "forks", "unique_contributors"]
    assert same_rows(rows_of(refreshed.select(*cols)), rows_of(full.select(*cols)))


def test_expiry_drops_old_dates(spark, tmp_path):
    folder = tables("sf0.01")
    events = spark.read.parquet(os.path.join(folder, "loaded_events.parquet")).withColumn(
        "event_date", F.to_date("created_at")
    )
    name = save_partitioned_table(events, table_name("events"), ["event_date"])
    path = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first().data_type
    report = {r.event_date: (r.rows, r.expired) for r in expire_partitions(spark, name, AS_OF, 14).collect()}
    limit = dt.date(2024, 6, 15)
    assert all(expired == (d < limit) for d, (_, expired) in report.items())
    left = {r.event_date for r in spark.table(name).select("event_date").distinct().collect()}
    assert left == {d for d, (_, expired) in report.items() if not expired}
    assert spark.read.parquet(path).where(F.col("event_date") < F.lit(limit)).count() == 0
    assert sum(n for n, _ in report.values()) == events.count()


def test_migration_keeps_every_row(spark, tmp_path):
    events = spark.read.parquet(os.path.join(tables("odd"), "loaded_events.parquet"))
    wide = files.migrate_events(spark, events, str(tmp_path / "wide"))
    assert wide.count() == events.count()
    assert wide.where(F.col("source_hour").isNotNull() | F.col("source_file").isNotNull()).count() == 0
    assert same_rows(rows_of(wide.select(*FLAT_COLUMNS)), rows_of(events.select(*FLAT_COLUMNS)))


def test_split_archives_round_trip(spark, tmp_path):
    path = os.path.join(tables("sf0.01"), "archive_lines.parquet")
    lines = spark.read.parquet(path)
    manifest = S.split_archives(lines, str(tmp_path / "chunks"), 40).collect()
    raw = pq.read_table(path).to_pylist()
    per_file = {}
    for r in sorted(raw, key=lambda r: (r["source_file"], r["line_no"])):
        per_file.setdefault(r["source_file"], []).append(r)
    for m in manifest:
        part = per_file[m.source_file][m.chunk_no * 40 : (m.chunk_no + 1) * 40]
        assert (m.first_line_no, m.last_line_no, m.line_count) == (part[0]["line_no"], part[-1]["line_no"], len(part))
    assert sum(m.line_count for m in manifest) == len(raw)
    text = spark.read.text(str(tmp_path / "chunks" / "chunks")).count()
    assert text == len(raw)


def test_materialize_round_trip_in_fresh_folders(spark):
    from eventloom.session import checkpoint_dir, materialize

    # Made-up rows, including NULLs and a repeated row.
    df = spark.createDataFrame(
        [(1, "a", None), (2, None, 2.5), (2, None, 2.5), (None, "", 0.0)], "k bigint, s string, x double"
    )
    once = materialize(df, "probe")
    twice = materialize(df, "probe")
    assert sorted(once.collect(), key=repr) == sorted(df.collect(), key=repr)
    paths = once.inputFiles() + twice.inputFiles()
    base = checkpoint_dir(spark).replace("file:", "")
    assert all(base in p for p in paths)
    assert set(once.inputFiles()).isdisjoint(twice.inputFiles())
