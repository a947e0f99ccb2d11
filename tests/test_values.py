"""Values of reports and projections on small made-up rows and events."""

import datetime as dt
import json

import pytest

from eventloom.operators import analytics as A
from eventloom.operators.dimensions import refresh_repositories, refresh_users
from eventloom.operators.flatten import extract_commits, flatten_events, widen_events
from eventloom.operators.profiling import reconcile_counts
from eventloom.operators.validate import check_lines
from eventloom.plans import archive, reports
from tests.conftest import tables
from tests.helpers import duck, norm, rows_of, sql_rows

AS_OF = "2024-06-29T00:00:00Z"


def event(kind: str, payload: dict, **more) -> str:
    base = {"id": "1", "type": kind, "actor": {"id": 5, "login": "ada"}, "repo": {"id": 7, "name": "org/b"}, "payload": payload, "public": True, "created_at": "2024-06-20T01:00:00Z"}
    return json.dumps({**base, **more})


def checked(spark, lines: list[str]):
    return check_lines(spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], "source_file string, line_no long, line string"), AS_OF)


def test_wide_columns_come_from_each_type(spark):
    pull = {"action": "closed", "number": 3, "pull_request": {"number": 3, "state": "closed", "title": "T", "body": None, "merged": True, "merge_commit_sha": "c1", "head": {"ref": "fix"}, "base": {"ref": "main"}}}
    lines = [
        event("PullRequestEvent", pull, org={"id": 9, "login": "org", "url": "u"}),
        event("PushEvent", {"ref": "refs/heads/main", "size": "2", "distinct_size": 1, "head": "h", "before": "b", "commits": [{}, {}]}),
        event("CreateEvent", {"ref": None, "ref_type": "repository", "master_branch": "main", "description": "d", "pusher_type": "user"}),
        event("WatchEvent", {"action": "started"}),
        event("ReleaseEvent", {"action": "published", "release": {"tag_name": "v1", "name": "One", "draft": False, "prerelease": True}}),
        event("ForkEvent", {"forkee": {"id": 70, "full_name": "x/b", "language": "Go"}}),
        event("IssueCommentEvent", {"action": "created", "issue": {"number": 4, "state": "open", "title": "I", "body": "B"}, "comment": {"id": 44}}),
        event("PullRequestReviewEvent", {"action": "created", "review": {"state": "approved"}}),
    ]
    want = [
        {"org_id": 9, "org_login": "org", "action": "closed", "pr_number": 3, "pr_state": "closed", "pr_title": "T", "pr_merged": True, "pr_merge_commit_sha": "c1", "pr_head_branch": "fix", "pr_base_branch": "main"},
        {"ref": "refs/heads/main", "push_size": 2, "push_distinct_size": 1, "push_head": "h", "push_before": "b"},
        {"ref_type": "repository", "master_branch": "main", "description": "d", "pusher_type": "user"},
        {"action": "started", "watch_action": "started"},
        {"action": "published", "release_tag_name": "v1", "release_name": "One", "release_draft": False, "release_prerelease": True},
        {"forkee_id": 70, "forkee_name": "x/b", "forkee_language": "Go"},
        {"action": "created", "issue_number": 4, "issue_state": "open", "issue_title": "I", "issue_body": "B", "comment_id": 44},
        {"action": "created", "review_state": "approved"},
    ]
    common = {"source_file", "line_no", "event_id", "event_type", "created_at", "public", "actor_id", "actor_login", "repo_id", "repo_name", "payload", "ingestion_timestamp", "processed_at", "org_url"}
    for row, own, line in zip(widen_events(checked(spark, lines), AS_OF).orderBy("line_no").collect(), want, lines):
        assert {k: v for k, v in row.asDict().items() if v is not None and k not in common} == own
        assert (row.event_id, row.actor_login, row.repo_name, row.created_at) == ("1", "ada", "org/b", dt.datetime(2024, 6, 20, 1))
        assert json.loads(row.payload) == json.loads(line)["payload"]


def test_issue_labels(spark):
    label = {"id": 1, "node_id": "n", "url": "u", "name": "bug", "color": "red", "default": True, "description": None}
    row = flatten_events(checked(spark, [event("IssuesEvent", {"issue": {"labels": [label, {**label, "id": 2, "extra": 1}]}})]), AS_OF).first()
    assert [x.asDict() for x in row.payload_issue_labels] == [label, {**label, "id": 2}]


def test_dimensions_from_events(spark):
    lines = [
        event("CreateEvent", {"ref_type": "repository", "master_branch": "main"}, org={"id": 9, "login": "org"}),
        event("PushEvent", {}, created_at="2024-06-21T00:00:00Z", actor={"id": 5, "login": "ada2"}),
        event("WatchEvent", {}, created_at="2024-06-22T00:00:00Z", repo={"id": 7, "name": "org/new"}, org={"id": 9, "login": "org"}),
        event("WatchEvent", {}, repo={"id": 8, "name": "solo/x"}),
    ]
    wide = widen_events(checked(spark, lines), AS_OF)
    repos = {r.repo_id: (r.repo_name, r.owner_id, r.owner_name, r.updated_at.day, r.pushed_at and r.pushed_at.day, r.default_branch) for r in refresh_repositories(wide, AS_OF).collect()}
    assert repos == {7: ("org/new", 9, "org", 22, 21, "main"), 8: ("solo/x", None, "solo", 20, None, None)}
    assert {(r.user_id, r.login, r.updated_at.day) for r in refresh_users(wide, AS_OF).collect()} == {(5, "ada", 22)}


def test_pull_requests_and_pushes(spark):
    pulls = [event("PullRequestEvent", {"pull_request": {"merged": i < 4}}) for i in range(10)] + [event("PullRequestEvent", {"pull_request": {"merged": True}}, repo={"id": 8, "name": "few/x"})] * 9
    pulls += [event("PullRequestEvent", {"pull_request": {}}, repo={"id": 9, "name": "none/x"})] * 10 + [event("PullRequestEvent", {}, created_at="2024-05-01T00:00:00Z")] * 5
    pushes = [event("PushEvent", {"ref": "r", "commits": [{}] * n} if n else {"ref": "r"}, id=str(i)) for i, n in enumerate([2, 0, 5, 5])]
    wide = widen_events(checked(spark, pulls + pushes), AS_OF)
    assert list(map(tuple, A.pr_merge_rate(wide, AS_OF).collect())) == [("org/b", 10, 4, 40.0), ("none/x", 10, None, None)]
    assert [(r.event_id, r.ref, r.commit_count) for r in A.largest_pushes(wide, "2024-06-20").collect()] == [("2", "r", 5), ("3", "r", 5), ("0", "r", 2)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_counts_of_the_event_table(spark, scale):
    con, folder = duck(tables(scale)), tables(scale)
    daily = {r[:2]: r[2:] for r in rows_of(reports.daily_event_stats(spark, folder))}
    for day, kind, n, actors in sql_rows(con, "select created_at::date, event_type, count(*), count(distinct actor_login) from loaded_events group by all"):
        assert daily[day, kind][0] == n and abs(daily[day, kind][1] - actors) <= max(1, 0.05 * actors)
    columns = [r[0] for r in con.execute("describe loaded_events").fetchall() if r[0] != "payload_issue_labels"]
    exact = con.execute("select " + ", ".join(f"count(distinct {c})" for c in columns) + " from loaded_events").fetchone()
    assert dict(rows_of(reports.distinct_profile(spark, folder))) == dict(zip(columns, exact))
    rows = {"repo_daily_stats": reports.repo_daily_stats, "dedup_events": reports.dedup_events, "developer_daily_activity": reports.developer_daily_activity, "bot_vs_human_activity": reports.bot_vs_human_activity}
    assert {r.name: (r.n, r.passed) for r in reports.mart_checks(spark, folder).collect()} == {k: (n := f(spark, folder).count(), n >= (2 if k.startswith("bot") else 1)) for k, f in rows.items()}
    top = sql_rows(con, "select created_at::date as d, repo_name, count(*) as n from loaded_events group by all order by n desc, d, repo_name nulls last limit 50")
    assert [(r.day, r.repo_name, r.total_events) for r in reports.top_repo_days(spark, folder).collect()] == top


def test_bot_report_is_in_order(spark):
    rows = [(r.day, r.event_count, r.actor_type) for r in reports.bot_report(spark, tables("sf0.01")).collect()]
    assert rows == sorted(rows, key=lambda r: (-r[0].toordinal(), -r[1], r[2])) and len(rows) > 20


def test_reconciled_counts(spark):
    side = lambda rows: spark.createDataFrame(rows, "field string, n long")
    got = reconcile_counts(side([("a", 4), ("b", 5), ("c", 2), ("d", 1), ("e", 0)]), side([("a", 4), ("b", 4), ("c", 3), ("e", 1), ("x", 1)]))
    assert {tuple(r) for r in got.collect()} == {
        ("a", 4, 4, "MATCH", 0, 0.0), ("b", 5, 4, "BQ_HIGHER", 1, 25.0), ("c", 2, 3, "LANDING_HIGHER", 1, 50.0),
        ("d", 1, None, "MISSING_DATA", None, None), ("e", 0, 1, "LANDING_HIGHER", 1, 0.0), ("x", None, 1, "MISSING_DATA", None, None),
    }
    assert archive.reconcile_distinct_counts(spark, tables("odd")).count() >= 20


def logs_of(spark, rows):
    """Log entries of (log, minute, severity, text), all of one service."""
    own = [(str(i), log, dt.datetime(2024, 6, 1, 20, minute), severity, text, (("cloud_run_job"), ("svc", None))) for i, (log, minute, severity, text) in enumerate(rows)]
    return spark.createDataFrame(own, "insert_id string, log_name string, timestamp timestamp, severity string, textPayload string, resource struct<type: string, labels: struct<service_name: string, job_name: string>>")


def test_commits_and_where_they_appear_first(spark):
    commit = lambda sha, **more: {"sha": sha, "author": {"name": "Ada", "email": "a@example.org"}, "message": "fix\n\nü", "distinct": True, **more}
    push = lambda commits, hour, **more: event("PushEvent", {"commits": commits}, created_at=f"2024-06-20T{hour:02d}:00:00Z", **more)
    lines = [push([commit("x"), commit("y", author=None, distinct="no")], 5), push([commit("x"), commit(None), commit("z"), commit("z")], 2), push([commit("x")], 1, repo={"id": 8, "name": "o/c"}), push([], 1), push("none", 1), event("WatchEvent", {"commits": [commit("x")]})]
    got = [(r.line_no, r.position, r.sha, r.author_name, r.is_distinct, r.is_first) for r in extract_commits(checked(spark, lines)).orderBy("line_no", "position").collect()]
    assert got == [
        (0, 0, "x", "Ada", True, False), (0, 1, "y", None, None, True),
        (1, 0, "x", "Ada", True, True), (1, 1, None, "Ada", True, None), (1, 2, "z", "Ada", True, True), (1, 3, "z", "Ada", True, False),
        (2, 0, "x", "Ada", True, True),
    ]
    assert {r.message for r in extract_commits(checked(spark, lines)).collect()} == {"fix\n\nü"}


def test_lives_of_pull_requests(spark):
    def change(hour, action, merged=None, number=3, kind="PullRequestEvent", event_id="1", repo="org/b"):
        return event(kind, {"action": action, "pull_request": {"number": number, "merged": merged}}, created_at=f"2024-06-20T{hour:02d}:30:00Z", id=event_id, repo={"id": 7, "name": repo})

    review = lambda hour, event_id, number=3: change(hour, "created", None, number, "PullRequestReviewEvent", event_id)
    lines = [change(1, "opened"), change(2, "opened"), review(3, "r1"), review(3, "r1"), review(4, "r2"), change(5, "closed", False), change(6, "reopened"), change(7, "closed", True, repo="org/new"), change(8, "closed", True, 4), review(1, "r3", 5), change(9, "opened", None, None)]
    got = {r.pr_number: tuple(x.hour if isinstance(x, dt.datetime) else x for x in r)[2:] for r in A.pull_request_lifecycle(widen_events(checked(spark, lines), AS_OF)).collect()}
    assert got == {3: (1, 3, 7, 7, 2, 6.0), 4: (None, None, 8, 8, 0, None)}


def test_changelog_of_releases(spark):
    merge = lambda hour, number, repo=7: event("PullRequestEvent", {"action": "closed", "pull_request": {"number": number, "merged": True, "title": f"T{number}"}}, created_at=f"2024-06-20T{hour:02d}:00:00Z", repo={"id": repo, "name": "x"})
    release = lambda hour, tag, draft=False: event("ReleaseEvent", {"action": "published", "release": {"tag_name": tag, "draft": draft}}, created_at=f"2024-06-20T{hour:02d}:00:00Z", repo={"id": 7, "name": "x"})
    lines = [merge(1, 1), merge(3, 2), merge(3, 2), merge(4, 3), merge(9, 4), merge(1, 5, 8), release(2, "draft", True), release(3, "v1"), release(5, "v3"), release(5, "v2"), release(6, "v1")]
    got = {(r.repo_id, r.pr_number, r.pr_title, r.release_tag_name, r.released_at.hour, r.merged_at.hour) for r in A.release_changelog(widen_events(checked(spark, lines), AS_OF)).collect()}
    assert got == {(7, 1, "T1", "v1", 3, 1), (7, 2, "T2", "v1", 3, 3), (7, 3, "T3", "v2", 5, 4)}
