"""Discussion loading and reports, checked against a plain-Python walk of the same forest."""

import collections
import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from eventloom.operators import discussions as DS
from eventloom.operators.threads import resolve_chains
from eventloom.plans import discussions
from tests.conftest import tables

AS_OF = "2024-06-29T00:00:00Z"


def latest_items(folder):
    items = pq.read_table(os.path.join(folder, "forum_items.parquet")).to_pylist()
    latest = {}
    for item in items:
        kept = latest.get(item["id"])
        if kept is None or item["fetched_at"] > kept["fetched_at"]:
            latest[item["id"]] = item
    return latest


def walk(latest):
    """story_id and depth of each comment by following parents one step at a time."""
    out = {}
    for cid, item in latest.items():
        if item["type"] != "comment":
            continue
        seen, node, depth = {cid}, item["parent"], 0
        result = (None, None)
        while node is not None and node in latest:
            parent = latest[node]
            if parent["type"] in DS.STORY_KINDS:
                result = (node, depth)
                break
            if node in seen:
                break
            seen.add(node)
            node, depth = parent["parent"], depth + 1
        out[cid] = result
    return out


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_comment_threads(spark, scale):
    folder = tables(scale)
    latest = latest_items(folder)
    want = walk(latest)
    comments = DS.comments(spark.read.parquet(os.path.join(folder, "forum_items.parquet")), AS_OF).collect()
    got = {r.comment_id: (r.story_id, r.depth) for r in comments}
    assert got == want
    for r in comments:
        parent = latest.get(r.parent_id)
        assert r.parent_author == (parent["by"] if parent else None)


def test_resolve_chains_cycles_and_depth(spark):
    # A made-up forest: a chain of 150 under story 1, an orphan, and a two-node cycle.
    nodes = [(100 + i, 1 if i == 0 else 100 + i - 1) for i in range(150)]
    nodes += [(900, 999), (901, 902), (902, 901)]
    df = spark.createDataFrame(nodes, "id bigint, parent bigint")
    stories = spark.createDataFrame([(1,)], "id bigint")
    got = {r.id: (r.terminal, r.passed) for r in resolve_chains(df, stories).collect()}
    assert got[100] == (1, 0) and got[249] == (1, 149)
    assert got[900] == (None, None) and got[901] == (None, None) and got[902] == (None, None)


def test_resolve_chains_matches_walk_on_mixed_forest(spark):
    # A made-up forest: long chains under terminals, long cycles with tails
    # leading into them, and chains ending at absent ids, so that rounds keep
    # resolving chains while the cycles stay unresolved.
    import random

    rng = random.Random(7)
    parent = {}
    next_id = 1000
    for terminal in (1, 2, 3):
        prev = terminal
        for _ in range(rng.randint(1, 300)):
            parent[next_id], prev = prev, next_id
            next_id += 1
    for length in (1, 2, 3, 64, 97):
        ring = list(range(next_id, next_id + length))
        next_id += length
        for a, b in zip(ring, ring[1:] + ring[:1]):
            parent[a] = b
        prev = ring[0]
        for _ in range(rng.randint(0, 40)):
            parent[next_id], prev = prev, next_id
            next_id += 1
    for _ in range(30):
        parent[next_id] = rng.choice(list(parent)) if rng.random() < 0.8 else 10**9 + next_id
        next_id += 1

    def walk_one(node):
        seen, hops, at = set(), 0, parent[node]
        while at in parent:
            if at in seen:
                return (None, None)
            seen.add(at)
            at, hops = parent[at], hops + 1
        return (at, hops) if at in (1, 2, 3) else (None, None)

    df = spark.createDataFrame(list(parent.items()), "id bigint, parent bigint")
    terms = spark.createDataFrame([(1,), (2,), (3,)], "id bigint")
    got = {r.id: (r.terminal, r.passed) for r in resolve_chains(df, terms).collect()}
    assert got == {n: walk_one(n) for n in parent}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_comment_subtree(spark, scale):
    folder = tables(scale)
    latest = latest_items(folder)
    comments = {i: x for i, x in latest.items() if x["type"] == "comment"}
    root = min(comments)
    children = collections.defaultdict(list)
    for cid, item in comments.items():
        children[item["parent"]].append(cid)
    depth, frontier = {root: 0}, [root]
    while frontier:
        nxt = []
        for node in frontier:
            for child in children[node]:
                if child not in depth:
                    depth[child] = depth[node] + 1
                    nxt.append(child)
        frontier = nxt
    table = DS.comments(spark.read.parquet(os.path.join(folder, "forum_items.parquet")), AS_OF)
    rows = DS.comment_subtree(table).collect()
    assert {r.comment_id: r.depth for r in rows} == depth
    order = [(r.depth, r.timestamp, r.comment_id) for r in rows]
    assert order == sorted(order)


def registrable(host, suffixes):
    if host is None:
        return None
    host = host.lower().rstrip(".")
    labels = host.split(".")
    if not host or any(not lab for lab in labels):
        return None
    best = 0
    for k in range(1, len(labels) + 1):
        if ".".join(labels[-k:]) in suffixes:
            best = k
    take = best + 1 if best else 2
    return ".".join(labels[-take:]) if len(labels) >= take else None


@pytest.mark.parametrize("scale", ["odd", "sf0.01", "sf0.1"])
def test_domain_distribution(spark, scale):
    folder = tables(scale)
    suffixes = {r["suffix"].lower() for r in pq.read_table(os.path.join(folder, "domain_suffixes.parquet")).to_pylist()}
    day = dt.date(2024, 6, 15)
    groups = collections.defaultdict(list)
    for item in latest_items(folder).values():
        if item["type"] not in DS.STORY_KINDS or item["url"] is None:
            continue
        if dt.datetime.fromtimestamp(item["time"], dt.timezone.utc).date() != day:
            continue
        url = item["url"]
        host = None
        if "://" in url:
            rest = url.split("://", 1)[1]
            for stop in "/:?#":
                rest = rest.split(stop, 1)[0]
            host = rest
        groups[registrable(host, suffixes)].append(item["score"])
    want = []
    for domain, scores in groups.items():
        known = [s for s in scores if s is not None]
        want.append((domain, len(scores), (sum(known) / len(known)) if known else None))
    want.sort(key=lambda r: (-r[1], r[0] is None, r[0] or ""))
    stories = DS.stories(spark.read.parquet(os.path.join(folder, "forum_items.parquet")), AS_OF)
    got = [tuple(r) for r in DS.domain_distribution(stories, spark.read.parquet(os.path.join(folder, "domain_suffixes.parquet")), day).collect()]
    assert [(d, n) for d, n, _ in got] == [(d, n) for d, n, _ in want[:50]]
    for (_, _, a), (_, _, b) in zip(got, want):
        assert a == pytest.approx(b)


def test_registrable_domain_rules(spark):
    # Made-up hosts and suffixes.
    suffixes = spark.createDataFrame([("test", "icann"), ("co.test", "icann")], "suffix string, section string")
    hosts = ["shop.example.co.test", "example.test", "co.test", "Example.TEST.", "localhost", None, "a..test"]
    rows = spark.createDataFrame([(i, h) for i, h in enumerate(hosts)], "story_id int, domain string")
    got = {r.story_id: r.registrable for r in DS.registrable_domain(rows, "domain", suffixes, "story_id").collect()}
    assert got == {0: "example.co.test", 1: "example.test", 2: None, 3: "example.test", 4: None, 5: None, 6: None}


def test_thread_summaries_add_up(spark):
    folder = tables("odd")
    comments = [r for r in discussions.discussion_comments(spark, folder).collect() if r.story_id is not None]
    rows = {r.story_id: r for r in discussions.thread_summary(spark, folder).collect()}
    assert rows.keys() == {r.story_id for r in discussions.discussion_stories(spark, folder).collect()}
    for story, r in rows.items():
        own = [c for c in comments if c.story_id == story]
        assert (r.comment_count, r.commenters) == (len(own), len({c.by for c in own} - {None}))
        assert (r.max_depth, r.first_comment_at) == (max((c.depth for c in own), default=None), min((c.timestamp for c in own), default=None))
        assert r.missing == (None if r.reported is None else r.reported - len(own))
