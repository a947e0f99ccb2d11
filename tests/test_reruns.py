"""Second runs, late rows and odd values: cases that a first run over clean data does not show."""

import json

import pytest
from pyspark.sql import functions as F

from eventloom.functions import json as J
from eventloom.operators.dimensions import upsert_by_key
from eventloom.plans.maintenance import upsert_events
from eventloom.schemas import FLAT_EVENT
from eventloom.sources.staging import load_staged, read_loaded, write_staging
from eventloom.sources.warehouse import with_event_date, write_partitioned

AS_OF = "2024-06-29T00:00:00Z"


def line(event_id: str, hour: int = 1) -> str:
    """A made-up valid event."""
    return json.dumps({
        "id": event_id, "type": "WatchEvent", "actor": {"id": 5, "login": "ada"}, "repo": {"id": 7, "name": "a/b"},
        "payload": {}, "public": True, "created_at": f"2024-06-20T{hour:02d}:00:00Z",
    })


@pytest.mark.parametrize("value, expected", [("1", 1), ('"42"', 42), ("1.0", None), ('"42\\n"', None), ('"1.5"', None), ("-3", -3), ("{}", None)])
def test_integers(spark, value, expected):
    row = spark.createDataFrame([(value,)], "t string").select(J.as_long(F.try_parse_json("t")).alias("n")).first()
    assert row.n == expected


@pytest.mark.parametrize("text, single", [('{"a":1}', True), ('{"a":1},0] junk', False), ('{"a":1} {"b":2}', False), (" [1] ", True), ('{"a":1}]', False)])
def test_text_after_a_value_is_noticed(spark, text, single):
    assert spark.createDataFrame([(text,)], "t string").select(J.is_single_json_value(F.col("t")).alias("x")).first().x is single


def events(spark, rows):
    """Flat events of (id, day, load hour); all other columns are NULL."""
    flat = spark.createDataFrame([], FLAT_EVENT)
    few = spark.createDataFrame(rows, "event_id string, day string, hour int")
    few = few.select("event_id", F.to_timestamp("day").alias("created_at"), F.make_timestamp(F.lit(2024), F.lit(7), F.lit(1), "hour", F.lit(0), F.lit(0)).alias("etl_create_ts"))
    return flat.unionByName(few, allowMissingColumns=True)


def test_moved_event_leaves_its_old_day(spark, tmp_path):
    path = str(tmp_path / "keyed")
    write_partitioned(with_event_date(events(spark, [("a", "2024-06-01", 1), ("b", "2024-06-02", 1)])), path, ["event_date"])
    for _ in range(2):
        table = upsert_events(spark, path, events(spark, [("a", "2024-06-03", 2)]))
        assert sorted((r.event_id, r.event_date.day) for r in table.collect()) == [("a", 3), ("b", 2)]


def test_archive_staged_in_fewer_files_is_replaced(spark, tmp_path):
    table = str(tmp_path / "table")
    rows = events(spark, [(str(n), f"2024-06-0{n}", 1) for n in range(1, 5)]).withColumn("source_file", F.lit("2024-06-01-1.json.gz"))
    for run, size in enumerate((1, 4)):
        root = str(tmp_path / f"bucket-{run}")
        write_staging(rows.where(F.col("event_id") <= 4 - 2 * run), root, size)
        records = load_staged(spark, root, table).collect()
        assert sum(r.rows_loaded for r in records) == read_loaded(spark, table).count() == 4 - 2 * run


def test_update_keeps_known_columns(spark):
    schema = "id long, name string, branch string, at int"
    stored = spark.createDataFrame([(1, "a", "main", 1), (2, "b", None, 5)], schema)
    fresh = spark.createDataFrame([(1, None, None, 2), (2, "old", "dev", 4), (3, "c", None, None)], schema)
    once = upsert_by_key(stored, fresh, ["id"], "at", ["branch"])
    expected = [(1, None, "main", 2), (2, "b", "dev", 5), (3, "c", None, None)]
    assert sorted(map(tuple, once.collect())) == expected
    assert sorted(map(tuple, upsert_by_key(once, fresh, ["id"], "at", ["branch"]).collect())) == expected
