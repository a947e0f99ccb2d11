"""Line validation and the flat projection, checked against a plain-Python statement of the rules."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from eventloom.operators import flatten as FL
from eventloom.operators import validate as V
from tests import reference_rules as R
from tests.conftest import tables

AS_OF = "2024-06-29T00:00:00Z"
AS_OF_DT = dt.datetime(2024, 6, 29)


def raw_lines(folder: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, "archive_lines.parquet")).to_pylist()


def lines_frame(spark, rows):
    return spark.createDataFrame(rows, "source_file string, line_no bigint, line string")


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_rules_match_reference(spark, scale):
    rows = raw_lines(tables(scale))
    want = {}
    for r in rows:
        errs = R.errors(r["line"], AS_OF_DT)
        if errs is not None:
            want[(r["source_file"], r["line_no"])] = errs
    got = {
        (r.source_file, r.line_no): list(r.errors)
        for r in V.validate_events(lines_frame(spark, rows), AS_OF).collect()
    }
    assert got.keys() == want.keys()
    wrong = {k: (got[k], want[k]) for k in want if got[k] != want[k]}
    assert not wrong, list(wrong.items())[:5]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_flat_columns_match_reference(spark, scale):
    rows = raw_lines(tables(scale))
    valid = [r for r in rows if R.errors(r["line"], AS_OF_DT) == []]
    checked = V.check_lines(lines_frame(spark, rows), AS_OF)
    got = {(r.source_file, r.line_no): r.asDict() for r in FL.flatten_events(checked, AS_OF).collect()}
    assert len(got) == len(valid)
    for r in valid:
        expected = R.flat(r["line"])
        actual = got[(r["source_file"], r["line_no"])]
        for name, value in expected.items():
            assert actual[name] == value, (r["source_file"], r["line_no"], name, actual[name], value)
        assert actual["etl_create_id"] == "GITHUB_PROCESSOR"
        assert actual["etl_create_ts"] == AS_OF_DT


# Lines made up for these tests, one per edge case.
EDGE_LINES = {
    "blank": "   ",
    "tab_only": "\t",
    "truncated": '{"id":"1","type":"PushEvent","actor":{"id":1',
    "trailing_junk": '{"id":"1","type":"PushEvent","actor":{"id":1},"repo":{"id":2},"created_at":"2024-06-01T00:00:00Z"} x',
    "two_objects": '{"id":"1"}{"id":"2"}',
    "array": "[1, 2]",
    "actor_string": '{"id":"1","type":"PushEvent","actor":"someone","repo":{"id":2},"created_at":"2024-06-01T00:00:00Z"}',
    "type_tab": '{"id":"1","type":"\\t","actor":{"id":1},"repo":{"id":2},"created_at":"2024-06-01T00:00:00Z"}',
    "empty_actor": '{"id":"1","type":"PushEvent","actor":{},"repo":{"id":2},"created_at":"2024-06-01T00:00:00Z"}',
    "negative_id": '{"id":"1","type":"PushEvent","actor":{"id":-1},"repo":{"id":2},"created_at":"2024-06-01T00:00:00Z"}',
    "string_id": '{"id":"007","type":"PushEvent","actor":{"id":"42"},"repo":{"id":2},"created_at":"2024-06-01T00:00:00"}',
    "decimal_id": '{"id":"1","type":"PushEvent","actor":{"id":1.5},"repo":{"id":2},"created_at":"2024-06-01T00:00:00Z"}',
    "at_as_of": '{"id":"1","type":"PushEvent","actor":{"id":1},"repo":{"id":2},"created_at":"2024-06-29T00:00:00+00:00"}',
    "after_as_of": '{"id":"1","type":"PushEvent","actor":{"id":1},"repo":{"id":2},"created_at":"2024-06-29T00:00:01Z"}',
    "junk_time": '{"id":"1","type":"PushEvent","actor":{"id":1},"repo":{"id":2},"created_at":"junk"}',
    "bare_year": '{"id":"1","type":"PushEvent","actor":{"id":1},"repo":{"id":2},"created_at":"2024"}',
    "only_id": '{"id":"1"}',
    "null_public": '{"id":"1","type":"X","actor":{"id":1},"repo":{"id":2},"created_at":"2024-06-01T00:00:00Z","public":null}',
    "crlf": '{"id":"1","type":"PushEvent","actor":{"id":1},"repo":{"id":2},"created_at":"2024-06-01T00:00:00Z"}\r',
}

EXPECTED = {
    "truncated": ["malformed"],
    "trailing_junk": ["malformed"],
    "two_objects": ["malformed"],
    "array": ["malformed"],
    "actor_string": ["malformed"],
    "type_tab": ["type_missing"],
    "empty_actor": ["actor_id_invalid"],
    "negative_id": ["actor_id_invalid"],
    "string_id": [],
    "decimal_id": ["actor_id_invalid"],
    "at_as_of": [],
    "after_as_of": ["created_at_future"],
    "junk_time": ["created_at_invalid"],
    "bare_year": ["created_at_invalid"],
    "only_id": ["actor_missing", "created_at_missing", "repo_missing", "type_missing"],
    "null_public": [],
    "crlf": [],
}


def test_edge_cases(spark):
    rows = [(name, i, line) for i, (name, line) in enumerate(EDGE_LINES.items())]
    got = {r.source_file: list(r.errors) for r in V.validate_events(lines_frame(spark, rows), AS_OF).collect()}
    assert "blank" not in got and "tab_only" not in got
    assert got == EXPECTED
    for name, line in EDGE_LINES.items():
        assert R.errors(line, AS_OF_DT) == EXPECTED.get(name)


def test_ids_kept_verbatim(spark):
    rows = [("f", 1, EDGE_LINES["string_id"])]
    flat = FL.flatten_events(V.check_lines(lines_frame(spark, rows), AS_OF), AS_OF).collect()[0]
    assert flat.event_id == "007" and flat.actor_id == 42
    assert flat.payload_issue_labels == []
    assert flat.created_at == dt.datetime(2024, 6, 1)


def test_file_stats_gate(spark):
    good = EDGE_LINES["string_id"]
    bad = EDGE_LINES["truncated"]
    rows = [("ten", i, bad if i == 0 else good) for i in range(10)]
    rows += [("eleven", i, bad if i == 0 else good) for i in range(11)]
    rows += [("empty", 0, "   ")]
    checked = V.check_lines(lines_frame(spark, rows), AS_OF)
    stats = {r.source_file: r for r in V.file_run_stats(checked).collect()}
    assert not stats["ten"].success and stats["ten"].errors == 1 and stats["ten"].records_in == 10
    assert stats["eleven"].success
    assert "empty" not in stats
    counts = {(r.source_file, r.rule): r.lines for r in V.validation_rule_counts(checked).collect()}
    assert counts == {("ten", "malformed"): 1, ("eleven", "malformed"): 1}
