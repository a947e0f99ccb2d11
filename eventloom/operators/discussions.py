"""Threaded discussions: stories, comments and users loaded from raw fetched items, and reports on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.functions.time import to_instant, ts_lit
from eventloom.operators.analytics import on_day
from eventloom.operators.dedup import latest_per_key
from eventloom.operators.threads import resolve_chains
from eventloom.session import materialize

STORY_KINDS = ["story", "job", "poll", "pollopt"]

STORY_COLUMNS = [
    "story_id", "by", "timestamp", "type", "title", "url", "domain", "score", "descendants", "text",
    "kids", "parts", "poll_id", "fetched_at", "is_dead", "is_deleted", "ingestion_timestamp", "processed_at",
]
COMMENT_COLUMNS = [
    "comment_id", "parent_id", "story_id", "by", "timestamp", "text", "kids", "fetched_at", "is_dead",
    "is_deleted", "depth", "parent_author", "ingestion_timestamp", "processed_at",
]


def latest_items(items: DataFrame) -> DataFrame:
    """The latest fetch of every item id (copies tied on ``fetched_at`` are identical)."""
    return latest_per_key(items, ["id"], [F.col("fetched_at").desc_nulls_last()])


def url_host(url):
    """Host of a URL: text after the first '://' up to '/', ':', '?' or '#', lower-cased; NULL without '://'."""
    return F.when(url.contains("://"), F.lower(F.regexp_extract(url, r"://([^/:?#]*)", 1)))


def stories(items: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Story-kind items (story, job, poll, pollopt) as the stories table, one row per id.

    The latest fetch of each id decides its kind, as for comments, so an id
    is never both a story and a comment.
    """
    stamp = ts_lit(as_of)
    rows = latest_items(items).where(F.col("type").isin(STORY_KINDS))
    return rows.select(
        F.col("id").alias("story_id"),
        "by",
        F.timestamp_seconds("time").alias("timestamp"),
        "type",
        "title",
        "url",
        url_host(F.col("url")).alias("domain"),
        "score",
        "descendants",
        "text",
        "kids",
        "parts",
        F.col("poll").alias("poll_id"),
        F.timestamp_seconds("fetched_at").alias("fetched_at"),
        F.coalesce(F.col("dead"), F.lit(False)).alias("is_dead"),
        F.coalesce(F.col("deleted"), F.lit(False)).alias("is_deleted"),
        stamp.alias("ingestion_timestamp"),
        stamp.alias("processed_at"),
    )


def comments(items: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Comment items as the comments table, with each comment's root story, depth and parent author.

    Roots and depths come from ``resolve_chains`` over the whole forest, so
    chains of any length resolve and cycles or absent parents end with NULL.
    The latest fetch of every item is computed once and written, since the
    chain walk, the story ids and the parent authors all read it.
    """
    stamp = ts_lit(as_of)
    latest = materialize(latest_items(items), "latest-items")
    comment_rows = latest.where(F.col("type") == "comment")
    story_ids = latest.where(F.col("type").isin(STORY_KINDS)).select("id")
    chains = resolve_chains(comment_rows.select("id", "parent"), story_ids)
    authors = latest.select(F.col("id").alias("_pid"), F.col("by").alias("parent_author"))
    joined = comment_rows.join(chains.withColumnRenamed("id", "_cid"), F.col("id") == F.col("_cid"), "left").join(
        authors, F.col("parent") == F.col("_pid"), "left"
    )
    return joined.select(
        F.col("id").alias("comment_id"),
        F.col("parent").alias("parent_id"),
        F.col("terminal").alias("story_id"),
        "by",
        F.timestamp_seconds("time").alias("timestamp"),
        "text",
        "kids",
        F.timestamp_seconds("fetched_at").alias("fetched_at"),
        F.coalesce(F.col("dead"), F.lit(False)).alias("is_dead"),
        F.coalesce(F.col("deleted"), F.lit(False)).alias("is_deleted"),
        F.col("passed").cast("int").alias("depth"),
        "parent_author",
        stamp.alias("ingestion_timestamp"),
        stamp.alias("processed_at"),
    )


def users(raw_users: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Raw user profiles as the users table, with the number of submitted items."""
    return raw_users.select(
        F.col("id").alias("username"),
        F.timestamp_seconds("created").alias("created"),
        "karma",
        "about",
        "submitted",
        F.when(F.col("submitted").isNotNull(), F.size("submitted")).cast("int").alias("submitted_count"),
        ts_lit(as_of).alias("last_updated"),
    )


def comment_subtree(comment_table: DataFrame, root_id: int | None = None) -> DataFrame:
    """The reply tree under one comment (by default the smallest id), with depth below it.

    The root is the terminal of ``resolve_chains``; chains that reach a story
    or an absent id first are outside the tree.  Every reply under the root
    has the root's story (both NULL when the root's chain is unresolved), so
    only the comments of that story are walked.
    """
    root = comment_table.agg(F.min("comment_id").alias("id")) if root_id is None else (
        comment_table.sparkSession.range(1).select(F.lit(root_id).cast("bigint").alias("id"))
    )
    root_story = comment_table.join(root, comment_table["comment_id"] == root["id"], "left_semi").select(
        F.col("story_id").alias("_root_story")
    )
    same_story = comment_table.join(
        root_story, comment_table["story_id"].eqNullSafe(root_story["_root_story"]), "left_semi"
    )
    nodes = same_story.join(root, same_story["comment_id"] == root["id"], "left_anti").select(
        F.col("comment_id").alias("id"), F.col("parent_id").alias("parent")
    )
    chains = resolve_chains(nodes, root)
    inside = chains.where(F.col("terminal").isNotNull()).select(
        F.col("id").alias("_cid"), (F.col("passed") + 1).cast("int").alias("_sub_depth")
    )
    root_row = root.select(F.col("id").alias("_cid"), F.lit(0).alias("_sub_depth"))
    tree = inside.unionByName(root_row)
    return (
        comment_table.join(tree, comment_table["comment_id"] == tree["_cid"])
        .select(
            "comment_id", "parent_id", "story_id", "by", "text", "timestamp", F.col("_sub_depth").alias("depth")
        )
        .orderBy("depth", F.col("timestamp").asc_nulls_last(), "comment_id")
    )


def top_commenters(comment_table: DataFrame, day: dt.date | str, n: int = 100) -> DataFrame:
    """The ``n`` most active commenters of a day with their mean comment length (code points)."""
    return (
        on_day(comment_table, day, "timestamp")
        .groupBy(F.col("by").alias("username"))
        .agg(F.count(F.lit(1)).alias("comment_count"), F.avg(F.length("text")).alias("avg_comment_length"))
        .orderBy(F.col("comment_count").desc(), F.col("username").asc_nulls_last())
        .limit(n)
    )


def top_stories(story_table: DataFrame, as_of: dt.datetime | str, n: int = 100, hours: int = 24) -> DataFrame:
    """The ``n`` highest-scoring stories since ``hours`` before ``as_of``, with comment count and hour."""
    since = to_instant(as_of) - dt.timedelta(hours=hours)
    return (
        story_table.where(F.col("timestamp") >= ts_lit(since))
        .select(
            "story_id",
            "title",
            "url",
            "score",
            F.col("descendants").alias("comment_count"),
            F.date_trunc("hour", "timestamp").alias("hour"),
        )
        .orderBy(F.col("score").desc_nulls_last(), F.col("story_id"))
        .limit(n)
    )


HOST_TEXT = r"^[a-z0-9_-]+(\.[a-z0-9_-]+)*$"


def registrable_domain(rows: DataFrame, host_col: str, suffixes: DataFrame, key: str) -> DataFrame:
    """Add ``registrable``: the longest listed suffix matching the host's last labels plus one label.

    Each host is exploded into its label suffixes and joined with the suffix
    table, which is broadcast when its size check passes; with no
    listed suffix, the last two labels.  NULL for malformed hosts and hosts
    with no label before the suffix.
    """
    host = F.regexp_replace(F.lower(F.col(host_col)), r"\.$", "")
    prepared = rows.withColumn("_host", F.when(host.rlike(HOST_TEXT), host)).withColumn(
        "_labels", F.split("_host", r"\.")
    )
    n = F.size("_labels")
    candidates = prepared.select(
        key, "_labels", F.explode_outer(F.sequence(F.lit(1), F.greatest(n, F.lit(1)))).alias("_i")
    ).select(
        key,
        "_labels",
        F.array_join(F.slice("_labels", F.col("_i"), n - F.col("_i") + 1), ".").alias("_suffix"),
        (n - F.col("_i") + 1).alias("_len"),
    )
    listed = suffixes.select(F.lower("suffix").alias("_entry")).distinct()
    matched = candidates.join(listed, candidates["_suffix"] == listed["_entry"], "left")
    best = matched.groupBy(key).agg(
        F.max(F.when(F.col("_entry").isNotNull(), F.col("_len"))).alias("_best"), F.first("_labels").alias("_lab")
    )
    size = F.size("_lab")
    take = F.coalesce(F.col("_best") + 1, F.lit(2))
    registrable = F.when(F.col("_lab").isNotNull() & (size >= take), F.array_join(F.slice("_lab", -take, take), "."))
    return rows.join(best.select(key, registrable.alias("registrable")), key, "left")


def domain_distribution(
    story_table: DataFrame, suffixes: DataFrame, day: dt.date | str, n: int = 50
) -> DataFrame:
    """Stories of a day with a URL, by registrable domain: story count and mean score; the ``n`` largest."""
    rows = on_day(story_table, day, "timestamp").where(F.col("url").isNotNull()).select("story_id", "domain", "score")
    with_domain = registrable_domain(rows, "domain", suffixes, "story_id")
    return (
        with_domain.groupBy(F.col("registrable").alias("domain"))
        .agg(F.count(F.lit(1)).alias("story_count"), F.avg("score").alias("avg_score"))
        .orderBy(F.col("story_count").desc(), F.col("domain").asc_nulls_last())
        .limit(n)
    )


def missing_items(items: DataFrame, users: DataFrame) -> DataFrame:
    """Ids that fetched items or users refer to but that were never fetched, with how many distinct ones refer to each."""
    listed = F.concat(*[F.coalesce(c, F.array().cast("array<bigint>")) for c in (F.col("kids"), F.col("parts"), F.array("poll"))])
    by_item = lambda way, target: items.select(F.lit(way).alias("way"), F.col("id").cast("string").alias("by"), target.alias("item_id"))
    references = (
        by_item("reply", F.col("parent"))
        .unionByName(by_item("list", F.explode(listed)))
        .unionByName(users.select(F.lit("user").alias("way"), F.col("id").alias("by"), F.explode("submitted").alias("item_id")))
        .where(F.col("item_id").isNotNull())
        .join(items.select(F.col("id").alias("item_id")), "item_id", "left_anti")
        .distinct()
    )
    count = lambda way, name: F.count_if(F.col("way") == way).alias(name)
    return references.groupBy("item_id").agg(count("reply", "replies"), count("list", "listed_by"), count("user", "submitted_by"))


def thread_summary(stories: DataFrame, comments: DataFrame) -> DataFrame:
    """Size, depth and span of every story's discussion, and how many reported comments were not fetched."""
    threads = comments.where(F.col("story_id").isNotNull()).groupBy("story_id").agg(
        F.count(F.lit(1)).alias("comment_count"),
        F.count_distinct("by").alias("commenters"),
        F.max("depth").alias("max_depth"),
        F.min("timestamp").alias("first_comment_at"),
        F.max("timestamp").alias("last_comment_at"),
    )
    summary = stories.select("story_id", F.col("descendants").alias("reported")).join(threads, "story_id", "left").fillna(0, ["comment_count", "commenters"])
    return summary.select(
        "story_id", "comment_count", "commenters", "max_depth", "first_comment_at", "last_comment_at", "reported",
        (F.col("reported") - F.col("comment_count")).alias("missing"),
    )
