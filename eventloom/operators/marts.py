"""The deployed rollups and marts, and the dashboard lists built on them.

Each is one ``groupBy`` with map-side partial aggregation, so a hot key (a busy
bot account, a busy repository) sends one partial row per task rather than its
rows.  Distinct counts are split by Spark into a first aggregation on
(key, value), which spreads a hot key over its distinct values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.functions.text import actor_class
from eventloom.functions.time import to_instant, ts_lit, utc_date, utc_hour

# Relative standard deviation of the approximate distinct counts.
DEFAULT_RSD = 0.02


def _type_count(event_type: str):
    return F.count_if(F.col("event_type") == event_type)


def _distinct(col: str, exact: bool, rsd: float):
    if exact:
        return F.count_distinct(col)
    return F.approx_count_distinct(col, rsd)


def repo_daily_stats(events: DataFrame, exact: bool = True, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Daily rollup per repository name, counting every stored row.

    Contributors are counted exactly by default: most groups are small, where a sketch costs more than the logins.
    """
    return (
        events.select(
            utc_date(F.col("created_at")).alias("day"), "repo_name", "event_type", "actor_login"
        )
        .groupBy("day", "repo_name")
        .agg(
            F.count(F.lit(1)).alias("total_events"),
            _type_count("PushEvent").alias("pushes"),
            _type_count("IssuesEvent").alias("issues"),
            _type_count("PullRequestEvent").alias("pull_requests"),
            _type_count("WatchEvent").alias("stars"),
            _type_count("ForkEvent").alias("forks"),
            _distinct("actor_login", exact, rsd).cast("bigint").alias("unique_contributors"),
        )
    )


def developer_daily_activity(stg: DataFrame) -> DataFrame:
    """Daily activity per (login, id) from deduplicated events.

    ``issues_opened`` and ``prs_opened`` count every action of those event
    types, closes included.
    """
    return (
        stg.select(
            utc_date(F.col("created_at")).alias("day"),
            "actor_login",
            "actor_id",
            "event_type",
            "payload_distinct_size",
            "repo_name",
            "created_at",
        )
        .groupBy("day", "actor_login", "actor_id")
        .agg(
            F.count(F.lit(1)).alias("total_events"),
            _type_count("PushEvent").alias("pushes"),
            _type_count("IssuesEvent").alias("issues_opened"),
            _type_count("PullRequestEvent").alias("prs_opened"),
            _type_count("IssueCommentEvent").alias("comments"),
            F.sum(F.coalesce(F.col("payload_distinct_size"), F.lit(0))).cast("bigint").alias("distinct_commits"),
            F.count_distinct("repo_name").alias("repos_touched"),
            F.min("created_at").alias("first_event"),
            F.max("created_at").alias("last_event"),
        )
        .withColumn("active_minutes", F.timestamp_diff("MINUTE", F.col("first_event"), F.col("last_event")))
    )


def bot_vs_human_activity(stg: DataFrame) -> DataFrame:
    """Daily activity of bots and humans, classified by login."""
    return (
        stg.select(
            utc_date(F.col("created_at")).alias("day"),
            actor_class(F.col("actor_login")).alias("actor_type"),
            "actor_login",
            "repo_name",
            "event_type",
        )
        .groupBy("day", "actor_type")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.count_distinct("actor_login").alias("unique_actors"),
            F.count_distinct("repo_name").alias("unique_repos"),
            _type_count("PushEvent").alias("pushes"),
            _type_count("PullRequestEvent").alias("prs"),
        )
    )


def hourly_window(events: DataFrame, start, end=None) -> DataFrame:
    """Rows with ``start <= created_at < end`` (no upper bound when ``end`` is None).

    When the frame carries the ``event_date`` partition column, the same range
    is added on it so that only the touched day partitions are read.
    """
    cond = F.col("created_at") >= ts_lit(start)
    if end is not None:
        cond = cond & (F.col("created_at") < ts_lit(end))
    if "event_date" in events.columns:
        cond = cond & (F.col("event_date") >= F.lit(dt.date.isoformat(_date_of(start))).cast("date"))
        if end is not None:
            cond = cond & (F.col("event_date") <= F.lit(dt.date.isoformat(_date_of(end))).cast("date"))
    return events.where(cond)


def _date_of(value) -> dt.date:
    return to_instant(value).date()


def hourly_activity(events: DataFrame, run_time: dt.datetime | str) -> DataFrame:
    """Summary by (hour, type) of rows in [run_time - 2h, start of run_time's hour)."""
    run = to_instant(run_time)
    start = run - dt.timedelta(hours=2)
    end = run.replace(minute=0, second=0, microsecond=0)
    return summarize_hours(hourly_window(events, start, end)).withColumn("etl_processed_at", ts_lit(run))


def summarize_hours(events: DataFrame) -> DataFrame:
    """Counts, exact distinct actors and repositories, and commits by (hour, type)."""
    return (
        events.select(
            utc_hour(F.col("created_at")).alias("hour"),
            "event_type",
            "actor_login",
            "repo_name",
            "payload_size",
            "payload_distinct_size",
        )
        .groupBy("hour", "event_type")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.count_distinct("actor_login").alias("unique_actors"),
            F.count_distinct("repo_name").alias("unique_repos"),
            F.sum(F.coalesce(F.col("payload_size"), F.lit(0))).cast("bigint").alias("total_commits"),
            F.sum(F.coalesce(F.col("payload_distinct_size"), F.lit(0))).cast("bigint").alias("distinct_commits"),
        )
    )


def hourly_totals(events: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Totals by hour since one hour before ``as_of``, no upper bound; distinct actors and repos by id."""
    start = to_instant(as_of) - dt.timedelta(hours=1)
    return (
        hourly_window(events, start)
        .select(utc_hour(F.col("created_at")).alias("hour"), "actor_id", "repo_id")
        .groupBy("hour")
        .agg(
            F.count(F.lit(1)).alias("total_events"),
            F.count_distinct("actor_id").alias("distinct_actors"),
            F.count_distinct("repo_id").alias("distinct_repos"),
        )
    )


def top_repo_days(repo_stats: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` busiest repository-days; ties by day, then name (NULL last)."""
    return repo_stats.orderBy(
        F.col("total_events").desc(), F.col("day").asc_nulls_last(), F.col("repo_name").asc_nulls_last()
    ).limit(n)


def top_developer_days(activity: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` busiest developer-days, without the id and the first and last times."""
    return (
        activity.orderBy(
            F.col("total_events").desc(),
            F.col("day").asc_nulls_last(),
            F.col("actor_login").asc_nulls_last(),
            F.col("actor_id").asc_nulls_last(),
        )
        .limit(n)
        .select(
            "day",
            "actor_login",
            "total_events",
            "pushes",
            "issues_opened",
            "prs_opened",
            "comments",
            "distinct_commits",
            "repos_touched",
            "active_minutes",
        )
    )


def bot_report(bot_activity: DataFrame) -> DataFrame:
    """All bot and human rows, newest day first, then the larger count."""
    return bot_activity.orderBy(F.col("day").desc(), F.col("event_count").desc(), F.col("actor_type"))
