"""Keyed dimension tables (repositories, users) kept current from what events carry.

Each refresh is one ``groupBy`` on the key with ``max_by`` aggregates, which
combine map-side, so a hot repository or account sends one partial row per
task.  Attributes that events do not carry stay NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventloom.functions.time import ts_lit, utc_date


def refresh_repositories(wide: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """One row per repository id: latest name and owner, last activity, last push, default branch."""
    latest = F.struct("created_at", "repo_name")
    is_repo_create = (F.col("event_type") == "CreateEvent") & (F.col("ref_type") == "repository")
    grouped = wide.where(F.col("repo_id").isNotNull()).groupBy("repo_id").agg(
        F.max_by(F.struct("repo_name", "org_id", "org_login"), latest).alias("_latest"),
        F.max("created_at").alias("updated_at"),
        F.max(F.when(F.col("event_type") == "PushEvent", F.col("created_at"))).alias("pushed_at"),
        F.max_by(
            F.col("master_branch"), F.when(is_repo_create, F.struct("created_at", "master_branch"))
        ).alias("default_branch"),
    )
    owner = F.substring_index(F.col("_latest.repo_name"), "/", 1)
    return grouped.select(
        "repo_id",
        F.col("_latest.repo_name").alias("repo_name"),
        F.when(F.col("_latest.org_login") == owner, F.col("_latest.org_id")).alias("owner_id"),
        owner.alias("owner_name"),
        "updated_at",
        "pushed_at",
        "default_branch",
        F.lit(None).cast("string").alias("description"),
        F.lit(None).cast("string").alias("language"),
        F.lit(None).cast("timestamp").alias("created_at"),
        F.lit(None).cast("bigint").alias("stargazers_count"),
        F.lit(None).cast("bigint").alias("forks_count"),
        F.lit(None).cast("array<string>").alias("topics"),
        ts_lit(as_of).alias("last_updated"),
    )


def refresh_users(wide: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """One row per actor id: the login of its latest event and that event's time."""
    latest = F.struct("created_at", "actor_login")
    grouped = wide.where(F.col("actor_id").isNotNull()).groupBy(F.col("actor_id").alias("user_id")).agg(
        F.max_by(F.col("actor_login"), latest).alias("login"),
        F.max("created_at").alias("updated_at"),
    )
    return grouped.select(
        "user_id",
        "login",
        "updated_at",
        F.lit(None).cast("boolean").alias("site_admin"),
        F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("string").alias("email"),
        F.lit(None).cast("string").alias("type"),
        F.lit(None).cast("bigint").alias("followers_count"),
        F.lit(None).cast("timestamp").alias("created_at"),
        ts_lit(as_of).alias("last_updated"),
    )


# Columns that an update may lack without their having changed.
KEPT_OF_REPOSITORIES = ["pushed_at", "default_branch", "description", "language", "created_at", "stargazers_count", "forks_count", "topics"]
KEPT_OF_USERS = ["site_admin", "name", "email", "type", "followers_count", "created_at"]


def upsert_by_key(target: DataFrame, updates: DataFrame, keys: list[str], version: str, kept: list[str] | None = None) -> DataFrame:
    """Merge ``updates`` into ``target``: one row per key, the greatest ``version`` winning (NULL oldest, updates first on ties).

    Columns in ``kept`` take their newest value that is not NULL, so an update that does not
    carry them leaves what is known.  Applying the same updates twice gives the same table.
    """
    stored = target.withColumn("_age", F.struct(F.col(version).alias("version"), F.lit(0).alias("new")))
    fresh = updates.withColumn("_age", F.struct(F.col(version).alias("version"), F.lit(1).alias("new")))
    values = [
        F.max_by(c, F.when(F.col(c).isNotNull(), F.col("_age")) if c in (kept or []) else F.col("_age")).alias(c)
        for c in target.columns
        if c not in keys
    ]
    merged = stored.unionByName(fresh, allowMissingColumns=True).groupBy(*keys).agg(*values)
    return merged.select(*target.columns)


def entities(events: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """What events tell about each repository and user (``kind``, ``id``), with the times that this dates from.

    Works on flat and wide events alike; only the latter carry branches.
    """
    branch = F.lit(None).cast("string")
    if "master_branch" in events.columns:
        branch = F.when((F.col("event_type") == "CreateEvent") & (F.col("ref_type") == "repository"), F.col("master_branch"))
    at, is_push = F.col("created_at"), F.col("event_type") == "PushEvent"
    repository = F.struct(F.lit("repository").alias("kind"), F.col("repo_id").alias("id"), F.col("repo_name").alias("name"), F.when(is_push, at).alias("pushed_at"), branch.alias("default_branch"))
    user = F.struct(F.lit("user").alias("kind"), F.col("actor_id").alias("id"), F.col("actor_login").alias("name"), F.lit(None).cast("timestamp").alias("pushed_at"), F.lit(None).cast("string").alias("default_branch"))
    rows = events.select(at.alias("updated_at"), F.inline(F.array(repository, user))).where(F.col("id").isNotNull())
    rows = rows.withColumn("name_at", F.when(F.col("name").isNotNull(), F.col("updated_at"))).withColumn("branch_at", F.when(F.col("default_branch").isNotNull(), F.col("updated_at")))
    return newest_entities(rows.withColumn("last_updated", ts_lit(as_of)))


def newest_entities(rows: DataFrame) -> DataFrame:
    """One row for each entity, every column as of the latest row that knows it.

    As each column keeps its own time, rows can be merged in any order and again and again.
    """
    newest = lambda column, time: F.max_by(column, F.when(F.col(column).isNotNull(), F.struct(time, column))).alias(column)
    return rows.groupBy("kind", "id").agg(
        newest("name", "name_at"),
        F.max("name_at").alias("name_at"),
        F.max("updated_at").alias("updated_at"),
        F.max("pushed_at").alias("pushed_at"),
        newest("default_branch", "branch_at"),
        F.max("branch_at").alias("branch_at"),
        F.max("last_updated").alias("last_updated"),
    )


def name_history(events: DataFrame) -> DataFrame:
    """Periods in which a repository had one name: ``valid_from``, ``valid_to`` (NULL for the last) and ``is_current``.

    Events are ordered by time, then name.  Changes are looked for within each day, and a
    day's first name is compared with the last one of the repository's day before, so a busy
    repository's events are spread over its days.
    """
    named = events.select("repo_id", "repo_name", "created_at", utc_date(F.col("created_at")).alias("day"))
    named = named.where(F.col("repo_id").isNotNull() & F.col("repo_name").isNotNull()).distinct()
    last = named.groupBy("repo_id", "day").agg(F.max_by("repo_name", F.struct("created_at", "repo_name")).alias("last"))
    carried = last.select("repo_id", "day", F.lag("last").over(Window.partitionBy("repo_id").orderBy("day")).alias("carried"))
    before = F.lag("repo_name").over(Window.partitionBy("repo_id", "day").orderBy("created_at", "repo_name"))
    turns = named.withColumn("before", before).where(F.col("before").isNull() | (F.col("before") != F.col("repo_name")))
    starts = turns.join(carried, ["repo_id", "day"]).where(~F.coalesce("before", "carried").eqNullSafe(F.col("repo_name")))
    next_start = F.lead("created_at").over(Window.partitionBy("repo_id").orderBy("created_at", "repo_name"))
    periods = starts.select("repo_id", "repo_name", F.col("created_at").alias("valid_from"), next_start.alias("valid_to"))
    return periods.withColumn("is_current", F.col("valid_to").isNull())
