"""Validation of raw archive lines and of the loaded event table.

``check_lines`` parses each non-blank line once and lists every rule it
breaks in one ``errors`` array, in a single narrow projection.  The other
operators aggregate that array: per file, per rule, or per type.  A line
breaking several rules is counted under each rule but rejected once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.functions import json as J
from eventloom.functions.time import parse_iso_instant, ts_lit
from eventloom.schemas import KNOWN_EVENT_TYPES
from eventloom.sources.archive import non_blank

REQUIRED_KEYS = ["id", "type", "created_at", "actor", "repo"]
OBJECT_KEYS = ["actor", "repo", "payload"]

# Every rule a raw line can break.
RULES = [
    "malformed",
    "id_missing",
    "type_missing",
    "created_at_missing",
    "actor_missing",
    "repo_missing",
    "actor_id_invalid",
    "repo_id_invalid",
    "created_at_invalid",
    "created_at_future",
]

# Error share at or above which a file fails the gate.
ERROR_GATE = 0.1


def _rule(condition: Column, name: str) -> Column:
    return F.when(F.coalesce(condition, F.lit(False)), F.lit(name))


def check_lines(lines: DataFrame, as_of: dt.datetime | str, check_ids: bool = True) -> DataFrame:
    """Parse and judge every non-blank line.

    Adds ``v`` (the parsed variant), ``created_ts`` (the parsed created_at),
    ``errors`` (sorted rule names) and ``is_valid``.  ``check_ids=False``
    skips the actor and repo id rules.  The envelope fields are read once into
    columns of their own, which keeps each projection small enough for code
    generation, and the result is fenced so filters on ``is_valid`` do not
    repeat the work.
    """
    base = [c for c in lines.columns]
    parsed = non_blank(lines).withColumn("v", J.parse_line(F.col("line")))
    v = F.col("v")
    keys = ["id", "type", "created_at", "actor", "repo", "payload"]
    envelope = parsed.select(
        *base,
        "v",
        (J.is_single_json_value(F.col("line")) & J.is_object(v)).alias("_single"),
        *[J.node(v, f"$.{k}").alias(f"_{k}") for k in keys],
    )
    shapes_ok = F.lit(True)
    for key in OBJECT_KEYS:
        n = F.col(f"_{key}")
        shapes_ok = shapes_ok & (~J.is_present(n) | J.is_object(n))
    malformed = ~F.coalesce(F.col("_single") & shapes_ok, F.lit(False))
    created_missing = J.is_blank_or_missing(F.col("_created_at"))

    checks = [
        _rule(J.is_blank_or_missing(F.col("_id")), "id_missing"),
        _rule(J.is_blank_or_missing(F.col("_type")), "type_missing"),
        _rule(created_missing, "created_at_missing"),
        _rule(J.is_blank_or_missing(F.col("_actor")), "actor_missing"),
        _rule(J.is_blank_or_missing(F.col("_repo")), "repo_missing"),
        _rule(~F.col("_created_missing") & F.col("created_ts").isNull(), "created_at_invalid"),
        _rule(F.col("created_ts") > ts_lit(as_of), "created_at_future"),
    ]
    if check_ids:
        for parent in ("actor", "repo"):
            ident = J.as_long(J.node(F.col(f"_{parent}"), "$.id"))
            bad = J.is_present(F.col(f"_{parent}")) & (ident.isNull() | (ident < 0))
            checks.append(_rule(bad, f"{parent}_id_invalid"))

    timed = envelope.select(
        "*",
        parse_iso_instant(J.as_text(F.col("_created_at"))).alias("created_ts"),
        created_missing.alias("_created_missing"),
        malformed.alias("_malformed"),
    )
    errors = F.when(F.col("_malformed"), F.array(F.lit("malformed"))).otherwise(
        F.array_sort(F.array_compact(F.array(*checks)))
    )
    judged = timed.select(*base, "v", "created_ts", errors.alias("errors"))
    return J.fence(judged.withColumn("is_valid", F.size("errors") == 0))


def validate_events(lines: DataFrame, as_of: dt.datetime | str, check_ids: bool = True) -> DataFrame:
    """One row per non-blank line: ``source_file, line_no, is_valid, errors``."""
    return check_lines(lines, as_of, check_ids).select("source_file", "line_no", "is_valid", "errors")


def file_run_stats(checked: DataFrame, gate: float = ERROR_GATE) -> DataFrame:
    """Per archive file audit from checked lines.

    ``errors`` counts rejected lines once each; ``rules_failed`` counts rule
    entries.  A file succeeds with at least one valid line and an error share
    below the gate.
    """
    stats = checked.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("records_in"),
        F.count_if(F.col("is_valid")).alias("records_out"),
        F.count_if(~F.col("is_valid")).alias("errors"),
        F.sum(F.size("errors")).cast("bigint").alias("rules_failed"),
        F.count_if(F.array_contains("errors", "created_at_future")).alias("warnings"),
    )
    share = F.try_divide(F.col("errors"), F.col("records_in"))
    return stats.withColumn("success", (F.col("records_out") > 0) & (share < F.lit(gate)))


def validation_rule_counts(checked: DataFrame) -> DataFrame:
    """Per file and rule, the number of lines breaking it."""
    return (
        checked.where(F.size("errors") > 0)
        .select("source_file", F.explode("errors").alias("rule"))
        .groupBy("source_file", "rule")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def unknown_event_types(checked: DataFrame, known: list[str] | None = None) -> DataFrame:
    """Event types outside the known list among valid lines, with count and first time seen."""
    known = known if known is not None else KNOWN_EVENT_TYPES
    event_type = J.as_text(J.node(F.col("v"), "$.type"))
    return (
        checked.where("is_valid")
        .select(event_type.alias("event_type"), F.col("created_ts"))
        .where(~F.col("event_type").isin(known))
        .groupBy("event_type")
        .agg(F.count(F.lit(1)).alias("events"), F.min("created_ts").alias("first_seen"))
    )


# Raw paths of the typed flat fields, and the type each must convert to.
COERCED_FIELDS = [
    ("actor_id", "$.actor.id", "integer"),
    ("repo_id", "$.repo.id", "integer"),
    ("payload_push_id", "$.payload.push_id", "integer"),
    ("payload_size", "$.payload.size", "integer"),
    ("payload_distinct_size", "$.payload.distinct_size", "integer"),
    ("public", "$.public", "boolean"),
    ("actor_site_admin", "$.actor.site_admin", "boolean"),
]


def coercion_counts(lines: DataFrame) -> DataFrame:
    """Per typed field, values present and not null that fail to convert; one scan, one row per field."""
    v = J.parse_line(F.col("line"))
    objects = non_blank(lines).select(F.col("line"), v.alias("v")).where(
        J.is_single_json_value(F.col("line")) & J.is_object(F.col("v"))
    )
    aggs = []
    for field, path, kind in COERCED_FIELDS:
        n = J.node(F.col("v"), path)
        converted = J.as_long(n) if kind == "integer" else J.as_boolean(n)
        aggs.append(F.count_if(J.is_present(n) & converted.isNull()).alias(field))
    counts = objects.agg(*aggs)
    stack = ", ".join(f"'{f}', `{f}`" for f, _, _ in COERCED_FIELDS)
    return counts.selectExpr(f"stack({len(COERCED_FIELDS)}, {stack}) as (field, coercion_errors)")


# Default declarative column rules of the event table.
DEFAULT_RULES = [
    {"column": "event_id", "nullable": False},
    {"column": "event_type", "nullable": False},
    {"column": "created_at", "nullable": False},
    {"column": "actor_login", "nullable": False},
    {"column": "repo_name", "nullable": False},
    {"column": "actor_id", "nullable": False, "min": 1},
    {"column": "repo_id", "nullable": False, "min": 1},
    {"column": "public", "nullable": True},
]


def rule_columns(rules: list[dict]) -> list[tuple[str, str, Column]]:
    """Compile declarative rules to (column, rule, violation predicate) triples.

    Supported keys: ``nullable``, ``allowed`` (a set of values), ``min``,
    ``max`` and ``pattern`` (a regex the text must match).  A NULL value breaks
    only ``not_null`` and skips the column's other checks.
    """
    compiled = []
    for rule in rules:
        name = rule["column"]
        c = F.col(name)
        if not rule.get("nullable", True):
            compiled.append((name, "not_null", c.isNull()))
        if "allowed" in rule:
            compiled.append((name, "allowed", c.isNotNull() & ~c.isin(list(rule["allowed"]))))
        if "min" in rule:
            compiled.append((name, "min", c.isNotNull() & (c < F.lit(rule["min"]))))
        if "max" in rule:
            compiled.append((name, "max", c.isNotNull() & (c > F.lit(rule["max"]))))
        if "pattern" in rule:
            compiled.append((name, "pattern", c.isNotNull() & ~c.cast("string").rlike(rule["pattern"])))
    return compiled


def check_rules(events: DataFrame, rules: list[dict] | None = None) -> DataFrame:
    """Violations per (column, rule) in one aggregation; every rule listed, even at 0."""
    compiled = rule_columns(rules if rules is not None else DEFAULT_RULES)
    aggs = [F.count_if(pred).alias(f"c{i}") for i, (_, _, pred) in enumerate(compiled)]
    counts = events.agg(*aggs)
    stack = ", ".join(f"'{col}', '{rule}', c{i}" for i, (col, rule, _) in enumerate(compiled))
    return counts.selectExpr(f"stack({len(compiled)}, {stack}) as (`column`, rule, violations)")
