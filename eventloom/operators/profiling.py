"""Profiling and reconciliation of raw archives and of the loaded table.

Raw-line profiles parse each line once into a variant and aggregate in one
pass; key discovery explodes object entries, so the work spreads over
(key, value) pairs rather than over files.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventloom.functions import json as J
from eventloom.schemas import KNOWN_EVENT_TYPES
from eventloom.sources.archive import non_blank

CORE_KEYS = ["id", "type", "created_at", "actor", "repo"]
ENVELOPE_KEYS = ["id", "type", "public", "created_at", "actor", "repo", "payload", "org", "other"]
ACTOR_KEYS = ["id", "login", "display_login", "gravatar_id", "url", "avatar_url", "type", "site_admin"]
REPO_KEYS = ["id", "name", "url"]
EXPECTED_PATHS = ENVELOPE_KEYS + [f"actor.{k}" for k in ACTOR_KEYS] + [f"repo.{k}" for k in REPO_KEYS]

# Raw JSON paths of the flat fields, for reconciliation: flat field -> path.
RAW_FIELD_PATHS = {
    "event_id": "id",
    "event_type": "type",
    "created_at": "created_at",
    "public": "public",
    **{f"actor_{k}": f"actor.{k}" for k in ACTOR_KEYS},
    **{f"repo_{k}": f"repo.{k}" for k in REPO_KEYS},
    **{f"payload_{k}": f"payload.{k}" for k in ["ref", "ref_type", "push_id", "size", "distinct_size", "head", "before"]},
}


def json_objects(lines: DataFrame) -> DataFrame:
    """Non-blank lines that hold exactly one JSON object, with the parsed variant ``v``."""
    parsed = non_blank(lines).withColumn("v", J.parse_line(F.col("line")))
    return parsed.where(J.is_single_json_value(F.col("line")) & J.is_object(F.col("v")))


def _with_object_flag(lines: DataFrame) -> DataFrame:
    parsed = non_blank(lines).withColumn("v", J.parse_line(F.col("line")))
    return parsed.withColumn("_obj", J.is_single_json_value(F.col("line")) & J.is_object(F.col("v")))


def field_presence(lines: DataFrame, paths: list[str] | None = None) -> DataFrame:
    """How often each key exists (explicit null counts) over all non-blank lines, with a status."""
    wanted = paths if paths is not None else EXPECTED_PATHS
    rows = _with_object_flag(lines)
    aggs = [F.count(F.lit(1)).alias("_total")]
    for i, path in enumerate(wanted):
        aggs.append(F.count_if(F.col("_obj") & J.exists(J.node(F.col("v"), f"$.{path}"))).alias(f"p{i}"))
    counts = rows.agg(*aggs)
    stack = ", ".join(f"'{p}', p{i}" for i, p in enumerate(wanted))
    out = counts.selectExpr("_total", f"stack({len(wanted)}, {stack}) as (path, n)")
    pct = F.try_divide(F.col("n") * 100.0, F.col("_total"))
    status = F.when(pct >= 99, "OK").when(F.col("n") > 0, "LOW").otherwise("MISSING")
    return out.select("path", "n", pct.alias("pct"), status.alias("status"))


def observed_keys(objects: DataFrame) -> DataFrame:
    """One row per (line, path, value): top-level keys, and keys of ``actor`` and ``repo`` when they are objects."""
    entries = F.try_variant_get(F.col("v"), "$", "map<string,variant>")
    top = objects.select("source_file", "line_no", F.explode(entries).alias("key", "value")).select(
        "source_file", "line_no", F.col("key").alias("path"), "value", F.lit(True).alias("top_level")
    )
    nested = []
    for parent in ("actor", "repo"):
        sub = F.try_variant_get(F.col("v"), f"$.{parent}", "map<string,variant>")
        nested.append(
            objects.select("source_file", "line_no", F.explode(sub).alias("key", "value")).select(
                "source_file",
                "line_no",
                F.concat(F.lit(f"{parent}."), F.col("key")).alias("path"),
                "value",
                F.lit(False).alias("top_level"),
            )
        )
    return top.unionByName(nested[0]).unionByName(nested[1])


def key_type_profile(lines: DataFrame) -> DataFrame:
    """Keys seen in raw events with the JSON types of their values; top-level keys flagged when mixed."""
    keys = observed_keys(json_objects(lines)).withColumn("type", J.value_type_name(F.col("value")))
    return keys.groupBy("path").agg(
        F.array_sort(F.collect_set("type")).alias("types"),
        F.count(F.lit(1)).alias("lines"),
        F.when(
            F.max("top_level"), F.size(F.array_remove(F.collect_set("type"), "null")) > 1
        ).alias("is_mixed"),
    )


def schema_drift(lines: DataFrame, expected: list[str] | None = None) -> DataFrame:
    """Expected paths never seen ('missing') and seen paths never expected ('unexpected')."""
    wanted = expected if expected is not None else EXPECTED_PATHS
    spark = lines.sparkSession
    seen = observed_keys(json_objects(lines)).select("path").distinct()
    exp = spark.createDataFrame([(p,) for p in wanted], "path string")
    missing = exp.join(seen, "path", "left_anti").withColumn("status", F.lit("missing"))
    unexpected = seen.join(exp, "path", "left_anti").withColumn("status", F.lit("unexpected"))
    return missing.unionByName(unexpected)


def raw_distinct_profile(lines: DataFrame, field_paths: dict[str, str] | None = None) -> DataFrame:
    """Exact distinct values per mapped raw path, compared as text; every path listed, even at 0."""
    mapping = field_paths if field_paths is not None else RAW_FIELD_PATHS
    objects = json_objects(lines)

    def text(path: str):
        n = J.node(F.col("v"), f"$.{path}")
        return F.when(J.is_present(n), F.coalesce(J.as_string(n), F.to_json(n)))

    pairs = F.explode(
        F.array(*[F.struct(F.lit(f).alias("field"), text(p).alias("value")) for f, p in mapping.items()])
    )
    values = objects.select(pairs.alias("p")).select("p.field", "p.value").where(F.col("value").isNotNull())
    counts = values.distinct().groupBy("field").agg(F.count(F.lit(1)).alias("n"))
    spark = lines.sparkSession
    names = spark.createDataFrame(list(mapping.items()), "field string, path string")
    return names.join(counts, "field", "left").select("field", "path", F.coalesce("n", F.lit(0)).alias("n"))


def reconcile_counts(table_profile: DataFrame, raw_profile: DataFrame) -> DataFrame:
    """Per field: the two distinct counts, a status, the absolute difference and its share of the smaller count."""
    t = table_profile.select("field", F.col("n").alias("table_count"))
    r = raw_profile.select("field", F.col("n").alias("landing_count"))
    joined = t.join(r, "field", "full")
    both = F.col("table_count").isNotNull() & F.col("landing_count").isNotNull()
    status = (
        F.when(~both, "MISSING_DATA")
        .when(F.col("table_count") == F.col("landing_count"), "MATCH")
        .when(F.col("table_count") > F.col("landing_count"), "BQ_HIGHER")
        .otherwise("LANDING_HIGHER")
    )
    diff = F.abs(F.col("table_count") - F.col("landing_count"))
    smaller = F.least("table_count", "landing_count")
    pct = F.when(smaller == 0, F.lit(0.0)).otherwise(diff * 100.0 / smaller)
    return joined.select(
        "field",
        "table_count",
        "landing_count",
        status.alias("status"),
        F.when(both, diff).alias("difference"),
        F.when(both, pct).alias("difference_pct"),
    )


def reconcile_totals(reconciled: DataFrame) -> DataFrame:
    """Number of fields per reconciliation status."""
    return reconciled.groupBy("status").agg(F.count(F.lit(1)).alias("fields"))


def archive_audit(lines: DataFrame, known: list[str] | None = None, sample_size: int = 20) -> DataFrame:
    """Per archive file: record counts, invalid and incomplete records, unknown types, core presence, type mix, verdict.

    Lines are parsed once: the narrow per-line flags are hash-partitioned by
    file and checkpointed (which keeps that partitioning), so the counts, the
    type mix and the samples all read them without another parse or shuffle.
    A file is one hourly archive, so no group grows beyond one file's lines.
    Failing-line samples are limited per file before they are gathered, so a
    file of bad lines sends at most ``sample_size`` numbers.
    """
    known_types = known if known is not None else KNOWN_EVENT_TYPES
    rows = _with_object_flag(lines)
    v = F.col("v")
    ok = F.col("_obj")
    core_present = {k: ok & J.is_present(J.node(v, f"$.{k}")) for k in CORE_KEYS}
    all_present = functools.reduce(lambda a, b: a & b, core_present.values())
    incomplete = ok & ~F.coalesce(all_present, F.lit(False))
    type_node = J.node(v, "$.type")
    unknown = ok & ~J.as_string(type_node).isin(known_types)
    flagged = rows.select(
        "source_file",
        "line_no",
        (~ok).alias("_invalid"),
        F.coalesce(incomplete, F.lit(False)).alias("_incomplete"),
        F.coalesce(unknown, F.lit(False)).alias("_unknown"),
        F.when(ok, J.as_text(type_node)).alias("_type"),
        *[F.coalesce(c, F.lit(False)).alias(f"_has_{k}") for k, c in core_present.items()],
    ).repartition("source_file").checkpoint()
    least_presence = F.least(*[F.count_if(F.col(f"_has_{k}")) for k in CORE_KEYS])
    counts = flagged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if("_invalid").alias("invalid_json"),
        F.count_if("_incomplete").alias("incomplete"),
        F.count_if("_unknown").alias("unknown_types"),
        (least_presence * 100.0 / F.count(F.lit(1))).alias("core_presence_pct"),
    )
    mix = (
        flagged.where(F.col("_type").isNotNull())
        .groupBy("source_file", "_type")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("source_file")
        .agg(F.map_from_entries(F.collect_list(F.struct("_type", "_n"))).alias("type_mix"))
    )
    failing = flagged.where(F.col("_invalid") | F.col("_incomplete") | F.col("_unknown"))
    w = Window.partitionBy("source_file").orderBy("line_no")
    samples = (
        failing.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= sample_size)
        .groupBy("source_file")
        .agg(F.array_sort(F.collect_list("line_no")).alias("samples"))
    )
    verdict = F.when(
        (F.col("invalid_json") > 0)
        | (F.col("incomplete") > 0)
        | (F.col("unknown_types") > 0)
        | (F.col("core_presence_pct") < 90),
        "FAIL",
    ).otherwise("PASS")
    return (
        counts.join(mix, "source_file", "left")
        .join(samples, "source_file", "left")
        .select(
            "source_file",
            "total_records",
            "invalid_json",
            "incomplete",
            "unknown_types",
            "core_presence_pct",
            F.coalesce(F.col("type_mix"), F.create_map().cast("map<string,bigint>")).alias("type_mix"),
            verdict.alias("verdict"),
            F.coalesce(F.col("samples"), F.array().cast("array<bigint>")).alias("samples"),
        )
    )


def mart_checks(marts: dict[str, DataFrame], minimums: dict[str, int] | None = None) -> DataFrame:
    """Row count per mart and whether it reaches its minimum (2 for the bot mart, else 1)."""
    mins = minimums if minimums is not None else {"bot_vs_human_activity": 2}
    out = None
    for name, df in marts.items():
        row = df.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("name"), "n", (F.col("n") >= mins.get(name, 1)).alias("passed")
        )
        out = row if out is None else out.unionByName(row)
    return out
