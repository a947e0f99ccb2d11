"""Discussion jobs: loading stories, comments and users from raw fetched items, and their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.operators import discussions as DS
from eventloom.operators.dimensions import upsert_by_key
from eventloom.session import ensure_utc, join_path, path_exists, work_dir
from eventloom.sources import tables as T
from eventloom.sources.warehouse import write_partitioned

AS_OF = "2024-06-29T00:00:00Z"
REPORT_DAY = "2024-06-15"


def _items(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return T.forum_items(spark, tables_dir)


def load_stories(spark: SparkSession, items: DataFrame, table_path: str, as_of: str = AS_OF) -> DataFrame:
    """Upsert story items into a stories table partitioned by story date; the newest fetch wins."""
    fresh = DS.stories(items, as_of).withColumn("story_date", F.to_date("timestamp"))
    merged = fresh
    if path_exists(spark, table_path):
        current = spark.read.parquet(table_path).join(fresh.select("story_date").distinct(), "story_date", "left_semi")
        merged = upsert_by_key(current, fresh, ["story_id"], "fetched_at")
    write_partitioned(merged, table_path, ["story_date"])
    return spark.read.parquet(table_path).drop("story_date")


def discussion_stories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_stories(spark, _items(spark, tables_dir), join_path(work_dir(spark, "discussions"), "stories"))


def discussion_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve every comment's story and depth and write the comments table partitioned by comment date."""
    path = join_path(work_dir(spark, "discussions"), "comments")
    rows = DS.comments(_items(spark, tables_dir), AS_OF).withColumn("comment_date", F.to_date("timestamp"))
    write_partitioned(rows, path, ["comment_date"])
    return spark.read.parquet(path).drop("comment_date")


def discussion_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert user profiles into the users table by username."""
    ensure_utc(spark)
    fresh = DS.users(T.forum_users(spark, tables_dir), AS_OF)
    path = join_path(work_dir(spark, "discussions"), "users")
    fresh.limit(0).write.parquet(path)
    merged = upsert_by_key(spark.read.parquet(path), fresh, ["username"], "last_updated")
    merged.write.mode("overwrite").parquet(path + "-v1")
    return spark.read.parquet(path + "-v1")


def missing_discussion_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the poller should fetch next."""
    return DS.missing_items(_items(spark, tables_dir), T.forum_users(spark, tables_dir))


def thread_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every story's discussion against the comment count that its source reports."""
    items = _items(spark, tables_dir)
    return DS.thread_summary(DS.stories(items, AS_OF), DS.comments(items, AS_OF))


def comment_subtree(spark: SparkSession, tables_dir: str) -> DataFrame:
    return DS.comment_subtree(DS.comments(_items(spark, tables_dir), AS_OF))


def top_commenters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day's most active commenters; their comments' stories are not needed, so no reply chain is resolved."""
    latest = DS.latest_items(_items(spark, tables_dir)).where(F.col("type") == "comment")
    return DS.top_commenters(latest.select("by", "text", F.timestamp_seconds("time").alias("timestamp")), REPORT_DAY)


def domain_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    stories = DS.stories(_items(spark, tables_dir), AS_OF)
    return DS.domain_distribution(stories, T.domain_suffixes(spark, tables_dir), REPORT_DAY)


def top_stories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return DS.top_stories(DS.stories(_items(spark, tables_dir), AS_OF), AS_OF)


TOP_STORIES_SQL = """
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn FROM forum_items)
  WHERE rn = 1 AND type IN ('story', 'job', 'poll', 'pollopt'))
SELECT id AS story_id, title, url, score, descendants AS comment_count,
       date_trunc('hour', to_timestamp("time")) AS hour
FROM latest WHERE to_timestamp("time") >= TIMESTAMPTZ '2024-06-28 00:00:00+00'
ORDER BY score DESC NULLS LAST, story_id LIMIT 100
"""

TOP_COMMENTERS_SQL = """
WITH latest AS (SELECT * FROM forum_items QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1)
SELECT "by" AS username, count(*) AS comment_count, avg(length(text)) AS avg_comment_length
FROM latest WHERE type = 'comment' AND CAST(to_timestamp("time") AS DATE) = DATE '2024-06-15'
GROUP BY 1 ORDER BY comment_count DESC, username NULLS LAST LIMIT 100
"""

DISCUSSION_USERS_SQL = """
SELECT id AS username, to_timestamp(created) AS created, karma, about, submitted,
       CAST(len(submitted) AS INTEGER) AS submitted_count, TIMESTAMPTZ '2024-06-29 00:00:00+00' AS last_updated
FROM forum_users
"""

MISSING_DISCUSSION_ITEMS_SQL = """
WITH refs AS (
  SELECT 'reply' AS way, CAST(id AS VARCHAR) AS by_id, parent AS item_id FROM forum_items
  UNION SELECT 'list', CAST(id AS VARCHAR), unnest(kids) FROM forum_items
  UNION SELECT 'list', CAST(id AS VARCHAR), unnest(parts) FROM forum_items
  UNION SELECT 'list', CAST(id AS VARCHAR), poll FROM forum_items
  UNION SELECT 'user', id, unnest(submitted) FROM forum_users)
SELECT item_id, count(*) FILTER (way = 'reply') AS replies, count(*) FILTER (way = 'list') AS listed_by,
       count(*) FILTER (way = 'user') AS submitted_by
FROM refs WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT id FROM forum_items) GROUP BY item_id
"""
