"""Projections of valid raw events: the flat table, the wide table, and a lenient five-column view.

All read from the variant parsed by ``check_lines``, driven by path mappings,
in one ``select`` each.  A missing key or a non-object parent gives NULL;
integer strings are cast; other mismatches give NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventloom.functions import json as J
from eventloom.functions.time import iso_utc_text, ts_lit
from eventloom.schemas import FLAT_COLUMNS, LABELS, PROCESSOR_ID
from eventloom.sources.archive import non_blank

# Flat column -> (raw path, kind).  Kinds: text, long, boolean.
FLAT_FIELDS = {
    "actor_id": ("$.actor.id", "long"),
    "actor_login": ("$.actor.login", "text"),
    "actor_display_login": ("$.actor.display_login", "text"),
    "actor_gravatar_id": ("$.actor.gravatar_id", "text"),
    "actor_url": ("$.actor.url", "text"),
    "actor_avatar_url": ("$.actor.avatar_url", "text"),
    "actor_type": ("$.actor.type", "text"),
    "actor_site_admin": ("$.actor.site_admin", "boolean"),
    "repo_id": ("$.repo.id", "long"),
    "repo_name": ("$.repo.name", "text"),
    "repo_url": ("$.repo.url", "text"),
    "public": ("$.public", "boolean"),
    "payload_ref": ("$.payload.ref", "text"),
    "payload_ref_type": ("$.payload.ref_type", "text"),
    "payload_push_id": ("$.payload.push_id", "long"),
    "payload_size": ("$.payload.size", "long"),
    "payload_distinct_size": ("$.payload.distinct_size", "long"),
    "payload_head": ("$.payload.head", "text"),
    "payload_before": ("$.payload.before", "text"),
}

# Wide column -> (raw path, kind), beyond the envelope, actor and repo fields.
WIDE_FIELDS = {
    "org_id": ("$.org.id", "long"),
    "org_login": ("$.org.login", "text"),
    "org_url": ("$.org.url", "text"),
    "action": ("$.payload.action", "text"),
    "ref": ("$.payload.ref", "text"),
    "ref_type": ("$.payload.ref_type", "text"),
    "master_branch": ("$.payload.master_branch", "text"),
    "description": ("$.payload.description", "text"),
    "pusher_type": ("$.payload.pusher_type", "text"),
    "push_size": ("$.payload.size", "long"),
    "push_distinct_size": ("$.payload.distinct_size", "long"),
    "push_head": ("$.payload.head", "text"),
    "push_before": ("$.payload.before", "text"),
    "pr_number": ("$.payload.pull_request.number", "long"),
    "pr_state": ("$.payload.pull_request.state", "text"),
    "pr_title": ("$.payload.pull_request.title", "text"),
    "pr_body": ("$.payload.pull_request.body", "text"),
    "pr_merged": ("$.payload.pull_request.merged", "boolean"),
    "pr_merge_commit_sha": ("$.payload.pull_request.merge_commit_sha", "text"),
    "pr_head_branch": ("$.payload.pull_request.head.ref", "text"),
    "pr_base_branch": ("$.payload.pull_request.base.ref", "text"),
    "issue_number": ("$.payload.issue.number", "long"),
    "issue_state": ("$.payload.issue.state", "text"),
    "issue_title": ("$.payload.issue.title", "text"),
    "issue_body": ("$.payload.issue.body", "text"),
    "release_tag_name": ("$.payload.release.tag_name", "text"),
    "release_name": ("$.payload.release.name", "text"),
    "release_draft": ("$.payload.release.draft", "boolean"),
    "release_prerelease": ("$.payload.release.prerelease", "boolean"),
    "forkee_id": ("$.payload.forkee.id", "long"),
    "forkee_name": ("$.payload.forkee.full_name", "text"),
    "forkee_language": ("$.payload.forkee.language", "text"),
    "comment_id": ("$.payload.comment.id", "long"),
    "review_state": ("$.payload.review.state", "text"),
}

WIDE_COLUMNS = (
    ["source_file", "line_no", "event_id", "event_type", "created_at", "public"]
    + ["actor_id", "actor_login", "actor_display_login", "actor_gravatar_id", "actor_url", "actor_avatar_url"]
    + ["repo_id", "repo_name", "repo_url", "org_id", "org_login", "org_url", "payload"]
    + ["action", "ref", "ref_type", "master_branch", "description", "pusher_type"]
    + ["push_size", "push_distinct_size", "push_head", "push_before"]
    + ["pr_number", "pr_state", "pr_title", "pr_body", "pr_merged", "pr_merge_commit_sha"]
    + ["pr_head_branch", "pr_base_branch", "issue_number", "issue_state", "issue_title", "issue_body"]
    + ["release_tag_name", "release_name", "release_draft", "release_prerelease"]
    + ["forkee_id", "forkee_name", "forkee_language", "watch_action", "comment_id", "review_state"]
    + ["ingestion_timestamp", "processed_at"]
)


def field(v: Column, path: str, kind: str) -> Column:
    n = J.node(v, path)
    if kind == "long":
        return J.as_long(n)
    if kind == "boolean":
        return J.as_boolean(n)
    return J.as_string(n)


def issue_labels(v: Column) -> Column:
    """``payload.issue.labels`` with its seven fields; ``[]`` when absent, null or not an array."""
    labels = F.try_variant_get(v, "$.payload.issue.labels", LABELS.simpleString())
    return F.coalesce(labels, F.array().cast(LABELS))


def flat_columns(as_of: dt.datetime | str, v: Column | None = None) -> list[Column]:
    """The 25 flat columns as expressions over the parsed variant ``v`` of a checked line."""
    v = F.col("v") if v is None else v
    columns = {
        "event_id": J.as_text(J.node(v, "$.id")),
        "event_type": J.as_text(J.node(v, "$.type")),
        "created_at": F.col("created_ts"),
    }
    for name, (path, kind) in FLAT_FIELDS.items():
        columns[name] = field(v, path, kind)
    columns["payload_issue_labels"] = issue_labels(v)
    columns["etl_create_ts"] = ts_lit(as_of)
    columns["etl_create_id"] = F.lit(PROCESSOR_ID)
    return [columns[name].alias(name) for name in FLAT_COLUMNS]


def flatten_events(checked: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """The 25 flat columns, keyed by ``source_file, line_no``, for valid lines.

    ``event_id`` and ``event_type`` are kept verbatim; ``org`` is dropped;
    lineage is stamped with ``as_of`` and the processor id.
    """
    return checked.where("is_valid").select("source_file", "line_no", *flat_columns(as_of))


def widen_events(checked: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """The wide per-type projection of valid lines, with org fields and the payload as JSON text."""
    v = F.col("v")
    columns: dict[str, Column] = {
        "source_file": F.col("source_file"),
        "line_no": F.col("line_no"),
        "event_id": J.as_text(J.node(v, "$.id")),
        "event_type": J.as_text(J.node(v, "$.type")),
        "created_at": F.col("created_ts"),
        "payload": J.as_json_text(J.node(v, "$.payload")),
    }
    for name in ["public", "actor_id", "actor_login", "actor_display_login", "actor_gravatar_id", "actor_url"]:
        columns[name] = field(v, *FLAT_FIELDS[name])
    for name in ["actor_avatar_url", "repo_id", "repo_name", "repo_url"]:
        columns[name] = field(v, *FLAT_FIELDS[name])
    for name, (path, kind) in WIDE_FIELDS.items():
        columns[name] = field(v, path, kind)
    columns["watch_action"] = F.when(columns["event_type"] == "WatchEvent", field(v, "$.payload.action", "text"))
    stamp = ts_lit(as_of)
    columns["ingestion_timestamp"] = stamp
    columns["processed_at"] = stamp
    return checked.where("is_valid").select(*[columns[name].alias(name) for name in WIDE_COLUMNS])


def extract_commits(checked: DataFrame) -> DataFrame:
    """One row for each commit that a valid push event lists, and whether it is the commit's first in its repository.

    The first is the earliest pushed, ties going to the first place in the archives.  A
    missing ``sha`` is no commit to compare, so those rows have no first.
    """
    pushes = checked.where(F.col("is_valid") & (J.as_text(J.node(F.col("v"), "$.type")) == "PushEvent"))
    rows = pushes.select(
        "source_file",
        "line_no",
        F.posexplode(F.try_variant_get("v", "$.payload.commits", "array<variant>")).alias("position", "commit"),
        J.as_text(J.node(F.col("v"), "$.id")).alias("event_id"),
        F.col("created_ts").alias("pushed_at"),
        *[field(F.col("v"), *FLAT_FIELDS[name]).alias(name) for name in ("repo_id", "repo_name")],
    )
    commit = F.col("commit")
    rows = rows.select(
        *[c for c in rows.columns if c != "commit"],
        field(commit, "$.sha", "text").alias("sha"),
        field(commit, "$.author.name", "text").alias("author_name"),
        field(commit, "$.author.email", "text").alias("author_email"),
        field(commit, "$.message", "text").alias("message"),
        field(commit, "$.distinct", "boolean").alias("is_distinct"),
    )
    place = ["source_file", "line_no", "position"]
    alone = F.when(F.col("sha").isNull(), F.xxhash64(*place))  # rows without a sha make no common group
    order = Window.partitionBy("repo_id", "sha", alone).orderBy("pushed_at", *place)
    return rows.withColumn("is_first", F.when(F.col("sha").isNotNull(), F.row_number().over(order) == 1))


def lenient_projection(lines: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Five columns of every line that parses as a JSON object, absent keys taking defaults.

    Only an absent key takes a default; a JSON null stays NULL.
    """
    v = J.parse_line(F.col("line"))
    objects = non_blank(lines).withColumn("v", v).where(J.is_single_json_value(F.col("line")) & J.is_object(F.col("v")))
    v = F.col("v")

    def text_or(path: str, default: Column) -> Column:
        n = J.node(v, path)
        return F.when(J.exists(n), J.as_text(n)).otherwise(default)

    event_type = text_or("$.type", F.lit("Unknown"))
    event_id = text_or("$.id", F.concat(F.lit("unknown-"), event_type))
    created_at = text_or("$.created_at", F.lit(iso_utc_text(as_of)))

    def nested_or_empty(parent: str, key: str) -> Column:
        parent_node = J.node(v, f"$.{parent}")
        child = J.node(v, f"$.{parent}.{key}")
        return F.when(J.is_object(parent_node) & J.exists(child), J.as_text(child)).otherwise(F.lit(""))

    return objects.select(
        "source_file",
        "line_no",
        event_id.alias("event_id"),
        event_type.alias("event_type"),
        created_at.alias("created_at"),
        nested_or_empty("actor", "login").alias("actor_login"),
        nested_or_empty("repo", "name").alias("repo_name"),
    )
