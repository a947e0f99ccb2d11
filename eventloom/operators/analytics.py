"""Ad-hoc analytics over the event table and the wide event projection.

Time-bounded reports take their window as arguments (never the clock) and
filter before aggregating, so the filter reaches the Parquet scan.  Top-k
reports sort on the metric and then on the group key, so ties are stable,
and are planned as a per-task top-k followed by one small merge.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventloom.functions.text import actor_class, sorted_list
from eventloom.functions.time import date_lit, to_instant, ts_lit, utc_date, utc_hour


def on_day(events: DataFrame, day: dt.date | str, ts_col: str = "created_at") -> DataFrame:
    """Rows whose UTC date of ``ts_col`` is ``day``, as a half-open time range so it prunes row groups."""
    d = dt.date.fromisoformat(day) if isinstance(day, str) else day
    start = dt.datetime(d.year, d.month, d.day)
    cond = (F.col(ts_col) >= ts_lit(start)) & (F.col(ts_col) < ts_lit(start + dt.timedelta(days=1)))
    if "event_date" in events.columns:
        cond = cond & (F.col("event_date") == date_lit(d))
    return events.where(cond)


def event_type_summary(events: DataFrame, day: dt.date | str | None = None, exact: bool = True) -> DataFrame:
    """Per type: events, distinct actors (logins) and distinct repository ids; largest first."""
    rows = on_day(events, day) if day is not None else events
    actors = F.count_distinct("actor_login") if exact else F.approx_count_distinct("actor_login", 0.02)
    return (
        rows.groupBy("event_type")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            actors.cast("bigint").alias("unique_actors"),
            F.count_distinct("repo_id").alias("unique_repos"),
        )
        .orderBy(F.col("event_count").desc(), F.col("event_type").asc_nulls_last())
    )


def daily_event_stats(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per (day, type): exact event count, approximate distinct logins."""
    return (
        events.select(utc_date(F.col("created_at")).alias("day"), "event_type", "actor_login")
        .groupBy("day", "event_type")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.approx_count_distinct("actor_login", rsd).cast("bigint").alias("unique_actors"),
        )
    )


def active_repos(events: DataFrame, as_of: dt.datetime | str, n: int = 100, hours: int = 24) -> DataFrame:
    """The ``n`` most active repositories of the ``hours`` before ``as_of``."""
    end = to_instant(as_of)
    start = end - dt.timedelta(hours=hours)
    rows = events.where((F.col("created_at") >= ts_lit(start)) & (F.col("created_at") < ts_lit(end)))
    return (
        rows.groupBy("repo_name")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.count_distinct("actor_id").alias("unique_contributors"),
            sorted_list(F.col("event_type")).alias("event_types"),
        )
        .orderBy(F.col("event_count").desc(), F.col("repo_name").asc_nulls_last())
        .limit(n)
    )


def push_stats(events: DataFrame, day: dt.date | str, n: int = 50) -> DataFrame:
    """Push events of one day per repository: mean and largest commits per push, pushes."""
    rows = on_day(events, day).where(F.col("event_type") == "PushEvent")
    return (
        rows.groupBy("repo_name")
        .agg(
            F.avg("payload_size").alias("avg_commits_per_push"),
            F.max("payload_size").alias("max_commits_in_single_push"),
            F.count(F.lit(1)).alias("total_pushes"),
        )
        .orderBy(F.col("total_pushes").desc(), F.col("repo_name").asc_nulls_last())
        .limit(n)
    )


def active_users(events: DataFrame, day: dt.date | str, n: int = 100) -> DataFrame:
    """The ``n`` most active logins of one day, with distinct repositories and their event types."""
    return (
        on_day(events, day)
        .groupBy("actor_login")
        .agg(
            F.count(F.lit(1)).alias("total_events"),
            F.count_distinct("repo_id").alias("unique_repos"),
            sorted_list(F.col("event_type")).alias("event_types"),
        )
        .orderBy(F.col("total_events").desc(), F.col("actor_login").asc_nulls_last())
        .limit(n)
    )


def activity_heatmap(events: DataFrame, day: dt.date | str) -> DataFrame:
    """Event counts by UTC hour of day and type for one day."""
    return (
        on_day(events, day)
        .groupBy(F.hour("created_at").alias("hour"), "event_type")
        .agg(F.count(F.lit(1)).alias("event_count"))
    )


def top_repos_daily(events: DataFrame) -> DataFrame:
    """Per (day, repo id, repo name): events, exact distinct actor ids, pushes.  No limit."""
    return (
        events.select(utc_date(F.col("created_at")).alias("day"), "repo_id", "repo_name", "actor_id", "event_type")
        .groupBy("day", "repo_id", "repo_name")
        .agg(
            F.count(F.lit(1)).alias("total_events"),
            F.count_distinct("actor_id").alias("unique_actors"),
            F.count_if(F.col("event_type") == "PushEvent").alias("pushes"),
        )
    )


def repo_event_types(events: DataFrame) -> DataFrame:
    """Per repository id (NULL a group of its own), its distinct event types sorted and joined by ', '.

    ``collect_set`` merges partial sets map-side, so a hot repository sends
    one small set per task, never its rows.
    """
    return events.groupBy("repo_id").agg(sorted_list(F.col("event_type")).alias("event_types"))


def table_overview(events: DataFrame) -> DataFrame:
    """Rows, time span and distinct ids per lineage stamp and overall."""
    metrics = [
        F.count(F.lit(1)).alias("total_rows"),
        F.min("created_at").alias("earliest_event"),
        F.max("created_at").alias("latest_event"),
        F.count_distinct("event_id").alias("distinct_event_ids"),
    ]
    per_stamp = (
        events.groupBy("etl_create_id").agg(*metrics).select(F.lit("stamp").alias("scope"), "*")
    )
    overall = events.agg(*metrics).select(
        F.lit("all").alias("scope"), F.lit(None).cast("string").alias("etl_create_id"), "*"
    )
    return per_stamp.unionByName(overall)


def event_type_share(events: DataFrame, day: dt.date | str) -> DataFrame:
    """Each type's count on one day and its percentage of the day.

    The window without partitioning runs over the small per-type aggregate, not the events.
    """
    counts = on_day(events, day).groupBy("event_type").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return counts.withColumn("percentage", F.col("count") * 100.0 / total)


def previous_event(stg: DataFrame) -> DataFrame:
    """For each deduplicated event, the time of the same login's previous event (NULL logins form one group).

    A busy account can hold a large share of all events, so the window runs
    per (login, hour) instead of per login.  The first event of each hour
    takes the latest time of the login's previous non-empty hour, found on
    the small per-(login, hour) aggregate.
    """
    rows = stg.select("event_id", "actor_login", "created_at").withColumn("_bucket", utc_hour(F.col("created_at")))
    w = Window.partitionBy("actor_login", "_bucket").orderBy(F.col("created_at").asc_nulls_first(), F.col("event_id"))
    ranked = rows.withColumn("_lag", F.lag("created_at").over(w)).withColumn("_rn", F.row_number().over(w))
    buckets = rows.groupBy("actor_login", "_bucket").agg(F.max("created_at").alias("_last"))
    carry = buckets.withColumn(
        "_carry", F.lag("_last").over(Window.partitionBy("actor_login").orderBy(F.col("_bucket").asc_nulls_first()))
    ).select(F.col("actor_login").alias("_login"), F.col("_bucket").alias("_b"), "_carry")
    joined = ranked.join(
        carry,
        ranked["actor_login"].eqNullSafe(carry["_login"]) & ranked["_bucket"].eqNullSafe(carry["_b"]),
        "left",
    )
    prev = F.when(F.col("_rn") == 1, F.col("_carry")).otherwise(F.col("_lag"))
    return joined.select("event_id", "actor_login", "created_at", prev.alias("prev_event"))


def find_events(
    events: DataFrame,
    types: list[str] | None = None,
    start: dt.datetime | str | None = None,
    end: dt.datetime | str | None = None,
    repo_id: int | None = None,
    exclude: list[str] | None = None,
    limit: int | None = 100,
) -> DataFrame:
    """Parameterised lookup: type list, half-open time range, repository; newest first."""
    rows = events
    if types:
        rows = rows.where(F.col("event_type").isin(types))
    if start is not None:
        rows = rows.where(F.col("created_at") >= ts_lit(start))
        if "event_date" in rows.columns:
            rows = rows.where(F.col("event_date") >= date_lit(to_instant(start).date()))
    if end is not None:
        rows = rows.where(F.col("created_at") < ts_lit(end))
        if "event_date" in rows.columns:
            rows = rows.where(F.col("event_date") <= date_lit(to_instant(end).date()))
    if repo_id is not None:
        rows = rows.where(F.col("repo_id") == F.lit(repo_id))
    rows = rows.orderBy(F.col("created_at").desc_nulls_last(), F.col("event_id").desc_nulls_last())
    if limit is not None:
        rows = rows.limit(limit)
    if exclude:
        rows = rows.drop(*exclude)
    return rows


def duplicate_ids(events: DataFrame) -> DataFrame:
    """Event ids stored more than once within the same UTC hour."""
    return (
        events.where(F.col("event_id").isNotNull())
        .groupBy(utc_hour(F.col("created_at")).alias("hour"), "event_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def hourly_integrity(events: DataFrame, low: int = 50_000, high: int = 300_000) -> DataFrame:
    """Per hour: rows, rows without an id, and whether the volume is within [low, high]."""
    return (
        events.groupBy(utc_hour(F.col("created_at")).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col("event_id").isNull()).alias("null_event_ids"),
        )
        .withColumn("in_range", F.col("row_count").between(low, high))
        .withColumn("passed", F.col("in_range") & (F.col("null_event_ids") == 0))
    )


def pr_merge_rate(wide: DataFrame, as_of: dt.datetime | str, n: int = 50, days: int = 30, min_prs: int = 10) -> DataFrame:
    """Pull-request events since the date of ``as_of`` minus ``days``, per repository with at least ``min_prs``."""
    since = to_instant(as_of).date() - dt.timedelta(days=days)
    rows = wide.where((F.col("event_type") == "PullRequestEvent") & (utc_date(F.col("created_at")) >= date_lit(since)))
    merged = F.sum(F.col("pr_merged").cast("bigint"))
    return (
        rows.groupBy("repo_name")
        .agg(F.count(F.lit(1)).alias("total_prs"), merged.alias("merged_prs"))
        .where(F.col("total_prs") >= min_prs)
        .withColumn("merge_rate", F.col("merged_prs") * 100.0 / F.col("total_prs"))
        .orderBy(F.col("merge_rate").desc_nulls_last(), F.col("repo_name").asc_nulls_last())
        .limit(n)
    )


def largest_pushes(wide: DataFrame, day: dt.date | str, n: int = 100) -> DataFrame:
    """Push events of one day ranked by the number of commits listed in the payload."""
    commits = F.json_array_length(F.get_json_object(F.col("payload"), "$.commits"))
    rows = on_day(wide, day).where(F.col("event_type") == "PushEvent")
    return (
        rows.select(
            "source_file",
            "line_no",
            "event_id",
            "repo_name",
            "actor_login",
            "created_at",
            F.col("ref"),
            commits.cast("int").alias("commit_count"),
        )
        .where(F.col("commit_count").isNotNull())
        .orderBy(
            F.col("commit_count").desc(),
            F.col("event_id").asc_nulls_last(),
            F.col("source_file"),
            F.col("line_no"),
        )
        .limit(n)
    )


def distinct_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Exact distinct non-NULL values per column, in one scan.

    Values are unpivoted to (field, value) text pairs, deduplicated, and
    counted per field, so the work spreads over the values instead of
    multiplying the rows once per column in one aggregation.  Strings keep
    case and white space; timestamps are rendered with microseconds.
    """
    cols = columns if columns is not None else [
        f.name for f in df.schema.fields if f.dataType.typeName() not in ("array", "map", "struct")
    ]
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("field"), _as_text(df, c).alias("value")) for c in cols])
    )
    values = df.select(pairs.alias("p")).select("p.field", "p.value").where(F.col("value").isNotNull())
    counts = values.distinct().groupBy("field").agg(F.count(F.lit(1)).alias("n"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "field string")
    return names.join(counts, "field", "left").select("field", F.coalesce(F.col("n"), F.lit(0)).alias("n"))


def _as_text(df: DataFrame, name: str):
    dtype = df.schema[name].dataType.typeName()
    c = F.col(name)
    if dtype == "timestamp":
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return c.cast("string")


def load_latency(events: DataFrame, late_minutes: int = 120) -> DataFrame:
    """Per hour of creation: how many minutes events took to be stored first, and how many took more than ``late_minutes``.

    Events with a row that has no load time are left out, as their first arrival is unknown.
    """
    first = (
        events.where(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(F.min(F.struct("etl_create_ts", "created_at")).alias("first"), F.count_if(F.col("etl_create_ts").isNull()).alias("unknown"))
        .where("unknown = 0")
        .select("first.*")
    )
    delay = (F.unix_micros("etl_create_ts") - F.unix_micros("created_at")) / 60e6
    delays = first.select(utc_hour(F.col("created_at")).alias("hour"), delay.alias("delay"))
    return delays.groupBy("hour").agg(
        F.count(F.lit(1)).alias("events"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY delay)").alias("median_minutes"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY delay)").alias("p95_minutes"),
        F.max("delay").alias("max_minutes"),
        F.count_if(F.col("delay") > late_minutes).alias("late_events"),
    )


def trending_repos(events: DataFrame, as_of: dt.datetime | str, n: int = 100, days: int = 7) -> DataFrame:
    """The repositories whose new stars grew most from one period of ``days`` to the next, with their latest name."""
    end = to_instant(as_of)
    middle, start = end - dt.timedelta(days=days), end - dt.timedelta(days=2 * days)
    at = F.col("created_at")
    past = events.where(F.col("repo_id").isNotNull() & (at < ts_lit(end)))
    stars = past.where((F.col("event_type") == "WatchEvent") & F.col("actor_id").isNotNull() & (at >= ts_lit(start)))
    fans = stars.select("repo_id", "actor_id", (at >= ts_lit(middle)).alias("new")).distinct()
    counts = fans.groupBy("repo_id").agg(F.count_if("new").alias("stars"), F.count_if(~F.col("new")).alias("previous_stars")).where("stars > 0")
    names = past.where(F.col("repo_name").isNotNull()).groupBy("repo_id").agg(F.max_by("repo_name", F.struct("created_at", "repo_name")).alias("repo_name"))
    top = counts.withColumn("growth", F.col("stars") - F.col("previous_stars")).orderBy(F.desc("growth"), "repo_id").limit(n)
    return top.join(names, "repo_id", "left").select("repo_id", "repo_name", "stars", "previous_stars", "growth").orderBy(F.desc("growth"), "repo_id")


def pull_request_lifecycle(wide: DataFrame) -> DataFrame:
    """When each pull request was opened, first reviewed, closed and merged, and the hours that merging took."""
    kind, at = F.col("event_type"), F.col("created_at")
    change, review = kind == "PullRequestEvent", kind == "PullRequestReviewEvent"
    requests = (
        wide.where(F.col("pr_number").isNotNull() & (change | review))
        .groupBy("repo_id", "pr_number")
        .agg(
            F.min(F.when(change & (F.col("action") == "opened"), at)).alias("opened_at"),
            F.min(F.when(review, at)).alias("first_review_at"),
            F.max(F.when(change & (F.col("action") == "closed"), at)).alias("closed_at"),
            F.min(F.when(change & F.col("pr_merged"), at)).alias("merged_at"),
            F.count_distinct(F.when(review, F.col("event_id"))).alias("reviews"),
            F.count_if(change).alias("changes"),
        )
        .where("changes > 0")
        .drop("changes")
    )
    hours = (F.unix_micros("merged_at") - F.unix_micros("opened_at")) / 3600e6
    return requests.withColumn("hours_to_merge", F.when(F.col("merged_at") >= F.col("opened_at"), hours))


def developer_retention(events: DataFrame) -> DataFrame:
    """Developers by the week of their first event, and how many of them were active in each week since."""
    people = events.where(F.col("actor_id").isNotNull() & (actor_class(F.col("actor_login")) == "human"))
    weeks = people.select("actor_id", F.to_date(F.date_trunc("week", "created_at")).alias("week")).groupBy("actor_id").agg(F.collect_set("week").alias("weeks"))
    active = weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    later = (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    counts = active.groupBy("cohort_week", later).agg(F.count(F.lit(1)).alias("active_developers"))
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("active_developers"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("cohort_size", size).withColumn("retention_pct", F.col("active_developers") * 100.0 / F.col("cohort_size"))


def contributor_concentration(events: DataFrame) -> DataFrame:
    """Per repository: commits, developers, the largest one's share, and the fewest who made half of the commits."""
    pushes = events.where((F.col("event_type") == "PushEvent") & (actor_class(F.col("actor_login")) == "human")).dropna(subset=["event_id", "repo_id", "actor_id"])
    once = pushes.groupBy("repo_id", "actor_id", "event_id").agg(F.max(F.coalesce("payload_distinct_size", F.lit(0))).alias("commits"))
    people = once.groupBy("repo_id", "actor_id").agg(F.sum("commits").alias("own")).where("own >= 1")
    largest_first = Window.partitionBy("repo_id").orderBy(F.desc("own"), "actor_id")
    ranked = people.select("repo_id", "own", F.row_number().over(largest_first).alias("place"), F.sum("own").over(largest_first).alias("so_far"), F.sum("own").over(Window.partitionBy("repo_id")).alias("commits"))
    return ranked.groupBy("repo_id").agg(
        F.max("commits").alias("commits"),
        F.count(F.lit(1)).alias("developers"),
        (F.max("own") * 100.0 / F.max("commits")).alias("top_share_pct"),
        F.min(F.when(F.col("so_far") * 2 >= F.col("commits"), F.col("place"))).cast("bigint").alias("half_made_by"),
    )


def release_changelog(wide: DataFrame) -> DataFrame:
    """For every published release the pull requests merged since the one before it.

    Releases and merges of a repository make one timeline, read from its end, so each merge
    meets the release that follows it last.
    """
    rows, at = wide.where(F.col("repo_id").isNotNull()), F.col("created_at")
    published = (F.col("event_type") == "ReleaseEvent") & F.col("release_tag_name").isNotNull() & ~F.coalesce("release_draft", F.lit(False))
    releases = rows.where(published).groupBy("repo_id", "release_tag_name").agg(F.min(at).alias("released_at"))
    changes = rows.where((F.col("event_type") == "PullRequestEvent") & F.col("pr_number").isNotNull())
    merges = changes.groupBy("repo_id", "pr_number").agg(
        F.min(F.when(F.col("pr_merged"), at)).alias("merged_at"),
        F.max_by("pr_title", F.when(F.col("pr_title").isNotNull(), F.struct("created_at", "pr_title"))).alias("pr_title"),
    ).where(F.col("merged_at").isNotNull())
    release = F.struct("release_tag_name", "released_at").alias("release")
    timeline = releases.select("repo_id", F.col("released_at").alias("at"), release).unionByName(merges.withColumn("at", F.col("merged_at")), allowMissingColumns=True)
    backwards = Window.partitionBy("repo_id").orderBy(F.desc("at"), F.col("release").isNull(), F.desc("release.release_tag_name"))
    following = timeline.withColumn("release", F.last("release", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, 0)))
    return following.where(F.col("pr_number").isNotNull() & F.col("release").isNotNull()).select("repo_id", "release.*", "pr_number", "pr_title", "merged_at")
