"""Jobs with lasting state and readers of other services' exports, on small made-up rows."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from eventloom.operators.dimensions import name_history
from eventloom.plans.maintenance import compact_events, read_hours, refresh_hourly_summary, repair_events, update_dimensions
from eventloom.schemas import FLAT_EVENT
from eventloom.sources.discussions import read_discussion_documents
from eventloom.sources.tables import union_logs
from eventloom.sources.warehouse import stored_rows, write_events

AS_OF = "2024-06-29T00:00:00Z"


def flat(spark, rows: list[dict]):
    """Flat events with the given values; ``at`` is a day and hour in June 2024."""
    few = [{**r, "created_at": dt.datetime(2024, 6, *r["at"])} for r in rows]
    fields = [*FLAT_EVENT.names, "source_file"]
    schema = StructType([*FLAT_EVENT.fields, StructField("source_file", StringType())])
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in few], schema)


def test_changed_hours_are_recomputed_whole(spark, tmp_path):
    events, summary = str(tmp_path / "events"), str(tmp_path / "summary")
    push = {"event_type": "PushEvent", "actor_login": "ada", "repo_name": "a/b", "payload_size": 2}
    watch = {"event_type": "WatchEvent", "actor_login": "bob", "repo_name": "a/b"}
    first = flat(spark, [{**push, "at": (1, 5), "source_file": "1"}, {**watch, "at": (1, 5), "source_file": "1"}, {**push, "at": (1, 6), "source_file": "1"}])
    late = flat(spark, [{**push, "actor_login": "eve", "at": (1, 5), "source_file": "2"}, {**push, "at": (2, 0), "source_file": "2"}])
    refresh_hourly_summary(spark, events, summary, first, "2024-06-02T00:00:00Z")
    for _ in range(2):
        got = refresh_hourly_summary(spark, events, summary, late, "2024-06-03T00:00:00Z")
    rows = {(r.hour.day, r.hour.hour, r.event_type): (r.event_count, r.unique_actors, r.total_commits, r.etl_processed_at.day) for r in got.collect()}
    assert rows == {(1, 5, "PushEvent"): (2, 2, 4, 3), (1, 5, "WatchEvent"): (1, 1, 0, 3), (1, 6, "PushEvent"): (1, 1, 2, 2), (2, 0, "PushEvent"): (1, 1, 2, 3)}
    # A corrected file takes its rows out of hours that it no longer has.
    refresh_hourly_summary(spark, events, summary, flat(spark, [{**watch, "at": (1, 6), "source_file": "2"}]), "2024-06-04T00:00:00Z")
    assert {(r.hour.day, r.hour.hour, r.event_type): r.event_count for r in read_hours(spark, summary).collect()} == {
        (1, 5, "PushEvent"): 1, (1, 5, "WatchEvent"): 1, (1, 6, "PushEvent"): 1, (1, 6, "WatchEvent"): 1
    }


def test_entities_keep_what_is_known_in_any_order(spark, tmp_path):
    wide = flat(spark, [
        {"event_type": "PushEvent", "repo_id": 1, "repo_name": "a/old", "actor_id": 5, "actor_login": "ada", "at": (1, 1)},
        {"event_type": "WatchEvent", "repo_id": 1, "repo_name": "a/new", "actor_id": 5, "actor_login": None, "at": (3, 1)},
        {"event_type": "CreateEvent", "repo_id": 1, "repo_name": None, "actor_id": None, "actor_login": "x", "at": (4, 1), "payload_ref_type": "repository"},
        {"event_type": "WatchEvent", "repo_id": None, "repo_name": "x", "actor_id": 6, "actor_login": "bob", "at": (2, 1)},
    ]).withColumn("ref_type", F.col("payload_ref_type")).withColumn("master_branch", F.when(F.col("event_type") == "CreateEvent", "main"))
    parts = [wide.where("day(created_at) <= 1"), wide.where("day(created_at) = 3"), wide.where("day(created_at) in (2, 4)")]
    want = {("repository", 1, "a/new", 4, 1, "main"), ("user", 5, "ada", 3, None, None), ("user", 6, "bob", 2, None, None)}
    for n, order in enumerate(([0, 1, 2], [2, 1, 0], [1, 2, 0, 1])):
        for part in order:
            got = update_dimensions(spark, str(tmp_path / str(n)), parts[part], AS_OF)
        assert {(r.kind, r.id, r.name, r.updated_at.day, r.pushed_at and r.pushed_at.day, r.default_branch) for r in got.collect()} == want


def test_log_tables_that_exist_are_read_as_one(spark, tmp_path):
    assert union_logs(spark, str(tmp_path), ["stdout"]).count() == 0
    spark.createDataFrame([("a", "x", "2024")], "textPayload string, insert_id string, other string").write.parquet(str(tmp_path / "stdout"))
    spark.createDataFrame([("b", "ERROR")] * 2, "insert_id string, severity string").write.parquet(str(tmp_path / "stderr"))
    got = union_logs(spark, str(tmp_path), ["stdout", "stderr", "requests"])
    assert got.columns == union_logs(spark, str(tmp_path), []).columns
    assert sorted((r.insert_id, r.log_name, r.severity or "") for r in got.collect()) == [("b", "stderr", "ERROR")] * 2 + [("x", "stdout", "")]


def test_discussion_documents(spark, tmp_path):
    """Made-up documents, one of them indented, with missing keys and lists."""
    story = {"id": 1, "type": "story", "text": "<p>a\n b &amp; ü</p>", "kids": [2, 3], "later": 9}
    (tmp_path / "1.json").write_text(json.dumps({"fetched_at": "2024-06-01T05:00:01", "comments": [], "stories": [story, story]}, indent=2))
    (tmp_path / "2.json").write_text(json.dumps({"comments": [{"id": 2, "parent": 1}], "fetched_at": "2024-06-01T06:00:00", "story_count": 0}))
    rows = read_discussion_documents(spark, str(tmp_path)).collect()
    assert sorted((r.section, r.id, r.parent or 0, r.text or "", r.fetched_at.hour) for r in rows) == [("comments", 2, 1, "", 6)] + [("stories", 1, 0, story["text"], 5)] * 2
    (tmp_path / "3.json").write_text("{")
    with pytest.raises(Exception, match="MALFORMED|malformed|FAILFAST"):
        read_discussion_documents(spark, str(tmp_path)).count()


def test_periods_of_names(spark):
    """A rename within a day, one between days, a name that comes back, and repeated rows."""
    steps = [((1, 5), "a/x"), ((1, 5), "a/x"), ((1, 9), "a/y"), ((3, 1), "a/y"), ((4, 1), "a/X"), ((9, 1), "a/y"), ((9, 2), None), ((9, 3), "a/y")]
    rows = [{"event_type": "WatchEvent", "repo_id": 1, "repo_name": name, "at": at} for at, name in steps] + [{"event_type": "WatchEvent", "repo_id": 2, "repo_name": "b", "at": (2, 0)}]
    got = [(r.repo_id, r.repo_name, r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current) for r in name_history(flat(spark, rows)).orderBy("repo_id", "valid_from").collect()]
    assert got == [(1, "a/x", 1, 1, False), (1, "a/y", 1, 4, False), (1, "a/X", 4, 9, False), (1, "a/y", 9, None, True), (2, "b", 2, None, True)]


def test_small_files_are_merged_once(spark, tmp_path):
    path = str(tmp_path / "events")
    rows = flat(spark, [{"event_id": str(i), "event_type": "WatchEvent", "at": (1 + i % 2, i % 24)} for i in range(60)] + [{"event_type": "PushEvent", "at": (3, 1)}] * 2)
    rows.withColumn("event_date", F.to_date("created_at")).repartition(5).write.partitionBy("event_date").parquet(path)
    before = sorted(map(repr, spark.read.parquet(path).collect()))
    small = {r.event_date.day: (r.row_count, r.files_after) for r in compact_events(spark, path).collect()}
    assert small == {1: (30, 1), 2: (30, 1), 3: (2, 1)} and sorted(map(repr, spark.read.parquet(path).collect())) == before
    assert all(r.files_before == r.files_after == 1 for r in compact_events(spark, path).collect())


def test_missing_events_are_added_once(spark, tmp_path):
    path = str(tmp_path / "events")
    write_events(flat(spark, [{"event_id": i, "event_type": "WatchEvent", "at": (1, 1)} for i in ("1", "2", "2", None)]), path)
    files = [("a", ["1", "2"]), ("b", ["2", "3", "3", "03"]), ("c", ["3", "4"])]
    archived = flat(spark, [{"event_id": i, "event_type": "WatchEvent", "at": (2, 1), "source_file": f} for f, ids in files for i in ids]).withColumn("line_no", F.monotonically_increasing_id())
    report = {tuple(r) for r in repair_events(spark, path, archived).collect()}
    assert report == {("a", 2, 2, 0, "complete"), ("b", 3, 1, 2, "partial"), ("c", 2, 0, 2, "absent")}
    assert {r.status for r in repair_events(spark, path, archived).collect()} == {"complete"}
    assert sorted(r.event_id or "" for r in stored_rows(spark, path).collect()) == ["", "03", "1", "2", "2", "3", "4"]
