"""Raw-line profiles and projections compared with plain-Python counts over the same lines."""

import collections
import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest

from eventloom.operators import flatten as FL
from eventloom.operators import profiling as P
from eventloom.operators import validate as V
from eventloom.schemas import KNOWN_EVENT_TYPES
from tests import reference_rules as R
from tests.conftest import tables

AS_OF = "2024-06-29T00:00:00Z"


def load(spark, scale):
    path = os.path.join(tables(scale), "archive_lines.parquet")
    return pq.read_table(path).to_pylist(), spark.read.parquet(path)


def json_type(value):
    if isinstance(value, dict):
        return "object"
    if isinstance(value, list):
        return "array"
    if isinstance(value, str):
        return "string"
    if isinstance(value, bool):
        return "boolean"
    if value is None:
        return "null"
    return "number"


def non_blank(rows):
    return [r for r in rows if not R.WHITE.fullmatch(r["line"])]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_field_presence(spark, scale):
    rows, df = load(spark, scale)
    lines = non_blank(rows)
    objects = [R.parse(r["line"]) for r in lines]
    got = {r.path: (r.n, r.status) for r in P.field_presence(df).collect()}
    for path in P.EXPECTED_PATHS:
        head, _, tail = path.partition(".")
        n = 0
        for obj in objects:
            if obj is None:
                continue
            if not tail:
                n += head in obj
            elif isinstance(obj.get(head), dict):
                n += tail in obj[head]
        pct = n * 100 / len(lines)
        status = "OK" if pct >= 99 else ("LOW" if n > 0 else "MISSING")
        assert got[path] == (n, status), path


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_key_types_and_drift(spark, scale):
    rows, df = load(spark, scale)
    types, counts = collections.defaultdict(set), collections.Counter()
    for r in non_blank(rows):
        obj = R.parse(r["line"])
        if obj is None:
            continue
        for key, value in obj.items():
            types[key].add(json_type(value))
            counts[key] += 1
        for parent in ("actor", "repo"):
            if isinstance(obj.get(parent), dict):
                for key, value in obj[parent].items():
                    types[f"{parent}.{key}"].add(json_type(value))
                    counts[f"{parent}.{key}"] += 1
    got = {r.path: (list(r.types), r.lines, r.is_mixed) for r in P.key_type_profile(df).collect()}
    want = {
        p: (sorted(t), counts[p], (len(t - {"null"}) > 1) if "." not in p else None) for p, t in types.items()
    }
    assert got == want
    drift = {r.path: r.status for r in P.schema_drift(df).collect()}
    expected = set(P.EXPECTED_PATHS)
    want_drift = {p: "missing" for p in expected - set(types)} | {p: "unexpected" for p in set(types) - expected}
    assert drift == want_drift


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_raw_distinct_profile(spark, scale):
    rows, df = load(spark, scale)
    values = collections.defaultdict(set)
    for r in non_blank(rows):
        obj = R.parse(r["line"])
        if obj is None:
            continue
        for field, path in P.RAW_FIELD_PATHS.items():
            node = obj
            for part in path.split("."):
                node = node.get(part) if isinstance(node, dict) else None
            if node is None:
                continue
            values[field].add(node if isinstance(node, str) else json.dumps(node, separators=(",", ":")))
    got = {r.field: r.n for r in P.raw_distinct_profile(df).collect()}
    assert got == {f: len(values[f]) for f in P.RAW_FIELD_PATHS}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_coercion_counts(spark, scale):
    rows, df = load(spark, scale)
    want = collections.Counter()
    for r in non_blank(rows):
        obj = R.parse(r["line"])
        if obj is None:
            continue
        for field, path, kind in V.COERCED_FIELDS:
            node = obj
            for part in path[2:].split("."):
                node = node.get(part, R.MISSING) if isinstance(node, dict) else R.MISSING
            if node is R.MISSING or node is None:
                continue
            ok = R.as_int(node) is not None if kind == "integer" else isinstance(node, bool)
            want[field] += not ok
    got = {r.field: r.coercion_errors for r in V.coercion_counts(df).collect()}
    assert got == {f: want[f] for f, _, _ in V.COERCED_FIELDS}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_lenient_projection(spark, scale):
    rows, df = load(spark, scale)
    want = {}
    for r in non_blank(rows):
        obj = R.parse(r["line"])
        if obj is None:
            continue
        event_type = R.text(obj["type"]) if "type" in obj else "Unknown"
        event_id = R.text(obj["id"]) if "id" in obj else (None if event_type is None else "unknown-" + event_type)
        created = R.text(obj["created_at"]) if "created_at" in obj else "2024-06-29T00:00:00+00:00"

        def nested(parent, key):
            holder = obj.get(parent)
            if not isinstance(holder, dict) or key not in holder:
                return ""
            return R.text(holder[key])

        want[(r["source_file"], r["line_no"])] = (
            event_id, event_type, created, nested("actor", "login"), nested("repo", "name")
        )
    got = {(r[0], r[1]): tuple(r[2:]) for r in FL.lenient_projection(df, AS_OF).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_archive_audit(spark, scale):
    rows, df = load(spark, scale)
    per_file = collections.defaultdict(list)
    for r in non_blank(rows):
        per_file[r["source_file"]].append(r)
    got = {r.source_file: r for r in P.archive_audit(df).collect()}
    assert set(got) == set(per_file)
    for name, lines in per_file.items():
        objs = [(r["line_no"], R.parse(r["line"])) for r in lines]
        invalid = [n for n, o in objs if o is None]
        incomplete = [n for n, o in objs if o is not None and any(o.get(k) is None for k in P.CORE_KEYS)]
        unknown = [
            n for n, o in objs if o is not None and isinstance(o.get("type"), str) and o["type"] not in KNOWN_EVENT_TYPES
        ]
        presence = min(sum(1 for _, o in objs if o is not None and o.get(k) is not None) for k in P.CORE_KEYS)
        mix = collections.Counter(
            R.text(o.get("type")) for _, o in objs if o is not None and R.text(o.get("type")) is not None
        )
        row = got[name]
        assert (row.total_records, row.invalid_json, row.incomplete, row.unknown_types) == (
            len(lines), len(invalid), len(incomplete), len(unknown)
        )
        assert row.core_presence_pct == pytest.approx(presence * 100 / len(lines))
        assert dict(row.type_mix) == dict(mix)
        failing = sorted(set(invalid) | set(incomplete) | set(unknown))
        assert list(row.samples) == failing[:20]
        assert row.verdict == ("FAIL" if failing or presence * 100 / len(lines) < 90 else "PASS")


def test_unknown_types_keep_rows(spark):
    # Lines made up for this test.
    line = '{"id":"1","type":"%s","actor":{"id":1},"repo":{"id":2},"created_at":"2024-06-0%dT00:00:00Z"}'
    rows = [("f", 1, line % ("OddEvent", 2)), ("f", 2, line % ("OddEvent", 1)), ("f", 3, line % ("PushEvent", 1))]
    checked = V.check_lines(spark.createDataFrame(rows, "source_file string, line_no bigint, line string"), AS_OF)
    got = [tuple(r) for r in V.unknown_event_types(checked).collect()]
    assert got == [("OddEvent", 2, dt.datetime(2024, 6, 1))]
    assert FL.flatten_events(checked, AS_OF).count() == 3
