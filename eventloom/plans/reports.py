"""Report jobs over the loaded event table, with their default parameters.

Each job takes a session and the folder holding the tables and returns a
lazy DataFrame.  The ``*_SQL`` constants state the same results in plain SQL
over tables of the same names; the test suite runs them in DuckDB as an
independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions.time import ts_lit
from eventloom.operators import analytics as A
from eventloom.operators import dedup as D
from eventloom.operators import marts as M
from eventloom.operators import validate as V
from eventloom.operators.dimensions import name_history
from eventloom.plans.maintenance import read_hours, read_rollup, store_hours, store_rollup
from eventloom.session import ensure_utc, materialize, work_dir
from eventloom.sources import tables as T

REPORT_DAY = "2024-06-15"


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return T.loaded_events(spark, tables_dir)


def dedup_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deduplicated staging view."""
    return D.dedup_events(_events(spark, tables_dir))


def repository_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names of every repository and when each was valid."""
    return name_history(_events(spark, tables_dir))


def repo_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily repository rollup over the stored rows, as stored by day."""
    path = work_dir(spark, "repo-daily-stats")
    store_rollup(M.repo_daily_stats(_events(spark, tables_dir)), path)
    return read_rollup(spark, path)


def developer_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily developer activity from the deduplicated view."""
    return M.developer_daily_activity(D.dedup_events(_events(spark, tables_dir)))


def dedup_within_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event table deduplicated one day at a time."""
    return D.dedup_within_days(_events(spark, tables_dir))


def bot_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bot and human activity for the dashboard, newest day first and the busier group on top."""
    return M.bot_report(bot_vs_human_activity(spark, tables_dir))


def bot_vs_human_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bot and human activity from the deduplicated view."""
    return M.bot_vs_human_activity(D.dedup_events(_events(spark, tables_dir)))


def hourly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly summary of a run at 12:20 on the report day, after the run of the hour before it.

    Both look back over the hour between them, so the later run replaces its rows.
    """
    events, path = _events(spark, tables_dir), work_dir(spark, "hourly-activity")
    for run_time in ("2024-06-15T11:20:00Z", "2024-06-15T12:20:00Z"):
        summary = materialize(M.hourly_activity(events, run_time), "hourly-run")
        store_hours(spark, summary, summary.select("hour").distinct(), path)
    return read_hours(spark, path).where(F.col("etl_processed_at") == ts_lit(run_time))


def hourly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly totals since one hour before 18:00 on the last loaded day."""
    return M.hourly_totals(_events(spark, tables_dir), "2024-06-20T18:00:00Z")


def top_repo_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 busiest repository-days."""
    return M.top_repo_days(M.repo_daily_stats(_events(spark, tables_dir)))


def top_developer_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 busiest developer-days."""
    return M.top_developer_days(M.developer_daily_activity(D.dedup_events(_events(spark, tables_dir))))


def event_type_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.event_type_summary(_events(spark, tables_dir))


def daily_event_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.daily_event_stats(_events(spark, tables_dir))


def active_repos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.active_repos(_events(spark, tables_dir), "2024-06-21T00:00:00Z")


def push_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.push_stats(_events(spark, tables_dir), REPORT_DAY)


def active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.active_users(_events(spark, tables_dir), REPORT_DAY)


def activity_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.activity_heatmap(_events(spark, tables_dir), REPORT_DAY)


def top_repos_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.top_repos_daily(_events(spark, tables_dir))


def repo_event_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.repo_event_types(_events(spark, tables_dir))


def table_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.table_overview(_events(spark, tables_dir))


def event_type_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.event_type_share(_events(spark, tables_dir), REPORT_DAY)


def previous_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The actor's previous event, over the deduplicated table, which is stored once as it is read twice."""
    narrow = D.dedup_events(_events(spark, tables_dir), ["event_id", "actor_login", "created_at"])
    return A.previous_event(materialize(narrow, "deduplicated"))


def load_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long the events of each hour took to reach the table."""
    return A.load_latency(_events(spark, tables_dir))


def trending_repos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repositories with the greatest growth in stars, a week after the other."""
    return A.trending_repos(_events(spark, tables_dir), "2024-06-21T00:00:00Z")


def developer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly cohorts of developers and how many stayed active."""
    return A.developer_retention(_events(spark, tables_dir))


def contributor_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repositories that depend on few people."""
    return A.contributor_concentration(_events(spark, tables_dir))


def find_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Push and pull-request events of one repository over two days, newest first."""
    return A.find_events(
        _events(spark, tables_dir),
        types=["PushEvent", "PullRequestEvent"],
        start="2024-06-10T00:00:00Z",
        end="2024-06-12T00:00:00Z",
        repo_id=7700001,
        exclude=["payload_issue_labels", "actor_url", "actor_avatar_url"],
        limit=500,
    )


def duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.duplicate_ids(_events(spark, tables_dir))


def hourly_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.hourly_integrity(_events(spark, tables_dir))


def distinct_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = _events(spark, tables_dir)
    return A.distinct_profile(events, [c for c in events.columns if c != "payload_issue_labels"])


def check_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.check_rules(_events(spark, tables_dir))


def mart_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the marts over the event table, with pass flags."""
    from eventloom.operators.profiling import mart_checks as checks

    events = _events(spark, tables_dir)
    stg = materialize(D.dedup_events(events), "deduplicated")
    return checks(
        {
            "repo_daily_stats": M.repo_daily_stats(events),
            "dedup_events": stg,
            "developer_daily_activity": M.developer_daily_activity(stg),
            "bot_vs_human_activity": M.bot_vs_human_activity(stg),
        }
    )


# Every row that may stand for its event and day: several where copies tie in both times but differ.
NEWEST_WITHIN_DAYS_SQL = """
SELECT CAST(created_at AS DATE) AS event_date, event_id, event_type, created_at, actor_login, actor_id, repo_name, repo_id,
       payload_ref, payload_size, payload_distinct_size, payload_issue_labels, etl_create_ts
FROM loaded_events WHERE event_id IS NOT NULL
QUALIFY rank() OVER (PARTITION BY CAST(created_at AS DATE), event_id
                     ORDER BY etl_create_ts DESC NULLS LAST, created_at DESC NULLS LAST) = 1
"""

DEDUP_EVENTS_SQL = """
SELECT event_id, event_type, created_at, actor_login, actor_id, repo_name, repo_id, payload_ref,
       payload_size, payload_distinct_size, payload_issue_labels, etl_create_ts
FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id
                               ORDER BY etl_create_ts DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
  FROM loaded_events WHERE event_id IS NOT NULL
) WHERE rn = 1
"""

REPO_DAILY_STATS_SQL = """
SELECT CAST(created_at AS DATE) AS day, repo_name, count(*) AS total_events,
       CAST(count_if(event_type = 'PushEvent') AS BIGINT) AS pushes,
       CAST(count_if(event_type = 'IssuesEvent') AS BIGINT) AS issues,
       CAST(count_if(event_type = 'PullRequestEvent') AS BIGINT) AS pull_requests,
       CAST(count_if(event_type = 'WatchEvent') AS BIGINT) AS stars,
       CAST(count_if(event_type = 'ForkEvent') AS BIGINT) AS forks,
       count(DISTINCT actor_login) AS unique_contributors
FROM loaded_events GROUP BY 1, 2
"""

_STG = f"({DEDUP_EVENTS_SQL})"

DEVELOPER_DAILY_ACTIVITY_SQL = f"""
SELECT CAST(created_at AS DATE) AS day, actor_login, actor_id, count(*) AS total_events,
       CAST(count_if(event_type = 'PushEvent') AS BIGINT) AS pushes,
       CAST(count_if(event_type = 'IssuesEvent') AS BIGINT) AS issues_opened,
       CAST(count_if(event_type = 'PullRequestEvent') AS BIGINT) AS prs_opened,
       CAST(count_if(event_type = 'IssueCommentEvent') AS BIGINT) AS comments,
       CAST(sum(coalesce(payload_distinct_size, 0)) AS BIGINT) AS distinct_commits,
       count(DISTINCT repo_name) AS repos_touched,
       min(created_at) AS first_event, max(created_at) AS last_event,
       CAST(date_sub('minute', min(created_at), max(created_at)) AS BIGINT) AS active_minutes
FROM {_STG} GROUP BY 1, 2, 3
"""

BOT_VS_HUMAN_ACTIVITY_SQL = f"""
SELECT CAST(created_at AS DATE) AS day,
       CASE WHEN suffix(actor_login, '[bot]') OR suffix(actor_login, '-bot') OR suffix(actor_login, 'Bot')
                 OR actor_login IN ('dependabot', 'renovate', 'github-actions') THEN 'bot' ELSE 'human' END AS actor_type,
       count(*) AS event_count, count(DISTINCT actor_login) AS unique_actors, count(DISTINCT repo_name) AS unique_repos,
       CAST(count_if(event_type = 'PushEvent') AS BIGINT) AS pushes,
       CAST(count_if(event_type = 'PullRequestEvent') AS BIGINT) AS prs
FROM {_STG} GROUP BY 1, 2
"""

HOURLY_ACTIVITY_SQL = """
SELECT date_trunc('hour', created_at) AS hour, event_type, count(*) AS event_count,
       count(DISTINCT actor_login) AS unique_actors, count(DISTINCT repo_name) AS unique_repos,
       CAST(sum(coalesce(payload_size, 0)) AS BIGINT) AS total_commits,
       CAST(sum(coalesce(payload_distinct_size, 0)) AS BIGINT) AS distinct_commits,
       TIMESTAMPTZ '2024-06-15 12:20:00+00' AS etl_processed_at
FROM loaded_events
WHERE created_at >= TIMESTAMPTZ '2024-06-15 10:20:00+00' AND created_at < TIMESTAMPTZ '2024-06-15 12:00:00+00'
GROUP BY 1, 2
"""

HOURLY_TOTALS_SQL = """
SELECT date_trunc('hour', created_at) AS hour, count(*) AS total_events,
       count(DISTINCT actor_id) AS distinct_actors, count(DISTINCT repo_id) AS distinct_repos
FROM loaded_events WHERE created_at >= TIMESTAMPTZ '2024-06-20 17:00:00+00' GROUP BY 1
"""

TOP_DEVELOPER_DAYS_SQL = f"""
SELECT day, actor_login, total_events, pushes, issues_opened, prs_opened, comments, distinct_commits,
       repos_touched, active_minutes
FROM ({DEVELOPER_DAILY_ACTIVITY_SQL})
ORDER BY total_events DESC, day ASC NULLS LAST, actor_login ASC NULLS LAST, actor_id ASC NULLS LAST
LIMIT 50
"""

EVENT_TYPE_SUMMARY_SQL = """
SELECT event_type, count(*) AS event_count, count(DISTINCT actor_login) AS unique_actors,
       count(DISTINCT repo_id) AS unique_repos
FROM loaded_events GROUP BY 1 ORDER BY event_count DESC, event_type
"""

ACTIVE_REPOS_SQL = """
SELECT repo_name, count(*) AS event_count, count(DISTINCT actor_id) AS unique_contributors,
       array_to_string(list_sort(list_distinct(list(event_type))), ', ') AS event_types
FROM loaded_events
WHERE created_at >= TIMESTAMPTZ '2024-06-20 00:00:00+00' AND created_at < TIMESTAMPTZ '2024-06-21 00:00:00+00'
GROUP BY 1 ORDER BY event_count DESC, repo_name ASC NULLS LAST LIMIT 100
"""

PUSH_STATS_SQL = """
SELECT repo_name, avg(payload_size) AS avg_commits_per_push, max(payload_size) AS max_commits_in_single_push,
       count(*) AS total_pushes
FROM loaded_events
WHERE event_type = 'PushEvent' AND CAST(created_at AS DATE) = DATE '2024-06-15'
GROUP BY 1 ORDER BY total_pushes DESC, repo_name ASC NULLS LAST LIMIT 50
"""

ACTIVE_USERS_SQL = """
SELECT actor_login, count(*) AS total_events, count(DISTINCT repo_id) AS unique_repos,
       array_to_string(list_sort(list_distinct(list(event_type))), ', ') AS event_types
FROM loaded_events WHERE CAST(created_at AS DATE) = DATE '2024-06-15'
GROUP BY 1 ORDER BY total_events DESC, actor_login ASC NULLS LAST LIMIT 100
"""

ACTIVITY_HEATMAP_SQL = """
SELECT CAST(hour(created_at) AS INTEGER) AS hour, event_type, count(*) AS event_count
FROM loaded_events WHERE CAST(created_at AS DATE) = DATE '2024-06-15' GROUP BY 1, 2
"""

TOP_REPOS_DAILY_SQL = """
SELECT CAST(created_at AS DATE) AS day, repo_id, repo_name, count(*) AS total_events,
       count(DISTINCT actor_id) AS unique_actors, CAST(count_if(event_type = 'PushEvent') AS BIGINT) AS pushes
FROM loaded_events GROUP BY 1, 2, 3
"""

REPO_EVENT_TYPES_SQL = """
SELECT repo_id, coalesce(array_to_string(list_sort(list_distinct(list(event_type))), ', '), '') AS event_types
FROM loaded_events GROUP BY 1
"""

TABLE_OVERVIEW_SQL = """
SELECT 'stamp' AS scope, etl_create_id, count(*) AS total_rows, min(created_at) AS earliest_event,
       max(created_at) AS latest_event, count(DISTINCT event_id) AS distinct_event_ids
FROM loaded_events GROUP BY etl_create_id
UNION ALL
SELECT 'all', NULL, count(*), min(created_at), max(created_at), count(DISTINCT event_id) FROM loaded_events
"""

EVENT_TYPE_SHARE_SQL = """
SELECT event_type, count(*) AS count, count(*) * 100.0 / sum(count(*)) OVER () AS percentage
FROM loaded_events WHERE CAST(created_at AS DATE) = DATE '2024-06-15' GROUP BY 1
"""

PREVIOUS_EVENT_SQL = f"""
SELECT event_id, actor_login, created_at,
       lag(created_at) OVER (PARTITION BY actor_login ORDER BY created_at, event_id) AS prev_event
FROM {_STG}
"""

FIND_EVENTS_SQL = """
SELECT * EXCLUDE (payload_issue_labels, actor_url, actor_avatar_url)
FROM loaded_events
WHERE event_type IN ('PushEvent', 'PullRequestEvent')
  AND created_at >= TIMESTAMPTZ '2024-06-10 00:00:00+00' AND created_at < TIMESTAMPTZ '2024-06-12 00:00:00+00'
  AND repo_id = 7700001
ORDER BY created_at DESC, event_id DESC NULLS LAST LIMIT 500
"""

DUPLICATE_IDS_SQL = """
SELECT date_trunc('hour', created_at) AS hour, event_id, count(*) AS n
FROM loaded_events WHERE event_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
"""

HOURLY_INTEGRITY_SQL = """
SELECT date_trunc('hour', created_at) AS hour, count(*) AS row_count,
       CAST(count_if(event_id IS NULL) AS BIGINT) AS null_event_ids,
       count(*) BETWEEN 50000 AND 300000 AS in_range,
       (count(*) BETWEEN 50000 AND 300000) AND count_if(event_id IS NULL) = 0 AS passed
FROM loaded_events GROUP BY 1
"""

CHECK_RULES_SQL = """
SELECT * FROM (VALUES
  ('event_id', 'not_null', (SELECT count(*) FROM loaded_events WHERE event_id IS NULL)),
  ('event_type', 'not_null', (SELECT count(*) FROM loaded_events WHERE event_type IS NULL)),
  ('created_at', 'not_null', (SELECT count(*) FROM loaded_events WHERE created_at IS NULL)),
  ('actor_login', 'not_null', (SELECT count(*) FROM loaded_events WHERE actor_login IS NULL)),
  ('repo_name', 'not_null', (SELECT count(*) FROM loaded_events WHERE repo_name IS NULL)),
  ('actor_id', 'not_null', (SELECT count(*) FROM loaded_events WHERE actor_id IS NULL)),
  ('actor_id', 'min', (SELECT count(*) FROM loaded_events WHERE actor_id < 1)),
  ('repo_id', 'not_null', (SELECT count(*) FROM loaded_events WHERE repo_id IS NULL)),
  ('repo_id', 'min', (SELECT count(*) FROM loaded_events WHERE repo_id < 1))
) AS t("column", rule, violations)
"""

REPOSITORY_NAME_HISTORY_SQL = """
WITH named AS (SELECT DISTINCT repo_id, repo_name, created_at FROM loaded_events WHERE repo_id IS NOT NULL AND repo_name IS NOT NULL),
ordered AS (SELECT *, lag(repo_name) OVER (PARTITION BY repo_id ORDER BY created_at, repo_name) AS before FROM named),
starts AS (SELECT * FROM ordered WHERE before IS DISTINCT FROM repo_name),
periods AS (
  SELECT repo_id, repo_name, created_at AS valid_from,
         lead(created_at) OVER (PARTITION BY repo_id ORDER BY created_at, repo_name) AS valid_to
  FROM starts)
SELECT *, valid_to IS NULL AS is_current FROM periods
"""

LOAD_LATENCY_SQL = """
WITH firsts AS (
  SELECT event_id, min({'e': etl_create_ts, 'c': created_at}) AS f FROM loaded_events WHERE event_id IS NOT NULL
  GROUP BY event_id HAVING count(*) = count(etl_create_ts)),
delays AS (SELECT date_trunc('hour', f.c) AS hour, (epoch_us(f.e) - epoch_us(f.c)) / 60e6 AS delay FROM firsts)
SELECT hour, count(*) AS events, quantile_disc(delay, 0.5) AS median_minutes, quantile_disc(delay, 0.95) AS p95_minutes,
       max(delay) AS max_minutes, count(*) FILTER (delay > 120) AS late_events
FROM delays GROUP BY hour
"""

TRENDING_REPOS_SQL = """
WITH past AS (SELECT * FROM loaded_events WHERE repo_id IS NOT NULL AND created_at < TIMESTAMPTZ '2024-06-21 00:00:00+00'),
fans AS (
  SELECT DISTINCT repo_id, actor_id, created_at >= TIMESTAMPTZ '2024-06-14 00:00:00+00' AS fresh FROM past
  WHERE event_type = 'WatchEvent' AND actor_id IS NOT NULL AND created_at >= TIMESTAMPTZ '2024-06-07 00:00:00+00'),
counts AS (SELECT repo_id, count(*) FILTER (fresh) AS stars, count(*) FILTER (NOT fresh) AS previous_stars FROM fans GROUP BY repo_id),
names AS (
  SELECT repo_id, repo_name FROM past WHERE repo_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY repo_id ORDER BY created_at DESC, repo_name DESC) = 1)
SELECT repo_id, repo_name, stars, previous_stars, stars - previous_stars AS growth
FROM counts LEFT JOIN names USING (repo_id) WHERE stars > 0 ORDER BY growth DESC, repo_id LIMIT 100
"""

HUMAN_SQL = """coalesce(NOT (actor_login LIKE '%[bot]' OR actor_login LIKE '%-bot' OR actor_login LIKE '%Bot'
  OR actor_login IN ('dependabot', 'renovate', 'github-actions')), true)"""

DEVELOPER_RETENTION_SQL = f"""
WITH weeks AS (
  SELECT DISTINCT actor_id, CAST(date_trunc('week', created_at) AS DATE) AS week FROM loaded_events
  WHERE actor_id IS NOT NULL AND {HUMAN_SQL}),
cohorts AS (SELECT *, min(week) OVER (PARTITION BY actor_id) AS cohort_week FROM weeks),
counts AS (
  SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, count(*) AS active_developers
  FROM cohorts GROUP BY ALL),
sizes AS (SELECT cohort_week, count(DISTINCT actor_id) AS cohort_size FROM cohorts GROUP BY ALL)
SELECT cohort_week, weeks_later, active_developers, cohort_size, active_developers * 100.0 / cohort_size AS retention_pct
FROM counts JOIN sizes USING (cohort_week)
"""

CONTRIBUTOR_CONCENTRATION_SQL = f"""
WITH once AS (
  SELECT repo_id, actor_id, event_id, max(coalesce(payload_distinct_size, 0)) AS n FROM loaded_events
  WHERE event_type = 'PushEvent' AND event_id IS NOT NULL AND repo_id IS NOT NULL AND actor_id IS NOT NULL AND {HUMAN_SQL} GROUP BY ALL),
people AS (SELECT repo_id, actor_id, CAST(sum(n) AS BIGINT) AS own FROM once GROUP BY ALL HAVING sum(n) >= 1),
lists AS (SELECT repo_id, list(own ORDER BY own DESC) AS sizes FROM people GROUP BY repo_id)
SELECT repo_id, CAST(list_sum(sizes) AS BIGINT) AS commits, len(sizes) AS developers, sizes[1] * 100.0 / list_sum(sizes) AS top_share_pct,
       list_min([i FOR i IN range(1, len(sizes) + 1) IF list_sum(sizes[1:i]) * 2 >= list_sum(sizes)]) AS half_made_by
FROM lists
"""
