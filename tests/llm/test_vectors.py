"""Vector operators against brute-force versions, on small tables with odd rows."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventloom.llm import neighbours
from eventloom.llm.clustering import cluster_vectors
from eventloom.llm.hard_negatives import Packed, best, mine_hard_negatives
from eventloom.llm.neighbours import hilbert, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, label int, block string, score double"  # with names that operators use themselves


def frame(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], label, "x", 1.0) for i, v, label in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    """Clusters, equal vectors under several ids, and vectors that are null, empty, zero, short or not finite."""
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(6, 64))
    out = [(i, (centres[i % 6] + 0.6 * rng.normal(size=64)) / 9, i % 4) for i in range(400)]
    out += [(400 + i, out[10][1], i % 3) for i in range(60)]
    odd = [None, [], [0.0] * 64, [0.1] * 20, [math.nan] * 64, [math.inf] + [0.0] * 63, [None] + [0.1] * 63]
    return out + [(500 + i, v, 1) for i, v in enumerate(odd)] + [(600, out[0][1], None)]


def usable(v):
    return v is not None and all(x is not None and math.isfinite(x) for x in v)


def padded(v):
    return np.array([*np.float32(v), *[0.0] * (64 - len(v))], dtype=np.float64)


def test_packed_products_are_exact():
    rng = np.random.default_rng(1)
    for size in (1, 100, 50_000, 20_000_000):
        rows, anchors = (rng.integers(-size, size + 1, (n, 24)) for n in (101, 7))
        bound = int(max((x.astype(float) ** 2).sum(axis=1).max() for x in (rows, anchors))) + 1
        assert np.array_equal(Packed(rows, bound).scores(anchors), anchors @ rows.T)


def test_best_scores_with_many_ties():
    rng = np.random.default_rng(2)
    scores, allowed = rng.integers(0, 4, (50, 90)), rng.random((50, 90)) < 0.5
    allowed[3] = False
    row, column = best(scores, allowed, 6)
    for n in range(50):
        order = sorted(np.flatnonzero(allowed[n]), key=lambda c: (-scores[n, c], c))[:6]
        assert sorted(order) == column[row == n].tolist()


def test_hard_negatives_match_scoring_every_pair(spark, rows):
    got = mine_hard_negatives(frame(spark, rows), F.col("vec_id") % 10 == 0)
    own = [(i, np.floor(256 * padded(v)).astype(int), label) for i, v, label in rows if usable(v) and label is not None]
    want = []
    for i, a, label in own:
        if i % 10:
            continue
        ranked = sorted((-int(a @ v), j, other) for j, v, other in own if j != i)
        for p, j, _ in [r for r in ranked if r[2] == label][:5]:
            fits = [(k, -n) for n, k, other in ranked if other != label and -30 * p <= -100 * n <= -90 * p][:10]
            want += [(i, j, rank, k, -p, n) for rank, (k, n) in enumerate(fits, 1)]
    assert sorted(map(tuple, got.collect())) == sorted(want) and len(want) > 500
    assert mine_hard_negatives(frame(spark, []), F.lit(True)).count() == 0


@pytest.mark.parametrize("factor", [1, 3000])
def test_clusters_match_comparing_every_centroid(spark, rows, factor):
    """Small components, and some far outside the range of the others."""
    rows = [(i, v if i % 50 or v is None else [x if x is None else x * factor for x in v], label) for i, v, label in rows]
    got = {r.vec_id: r for r in cluster_vectors(frame(spark, rows)).collect()}
    own = {i: np.floor(1024 * padded(v)).astype(np.int64) for i, v, _ in rows if usable(v) and len(v) == 64}
    ids, values = list(own), np.stack(list(own.values()))
    order = sorted(ids, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())
    centroids = np.stack([own[i] for i in order[:8]])
    for turn in range(11):
        distances = ((values[:, None] - centroids) ** 2).sum(axis=2)
        cluster = distances.argmin(axis=1)
        if turn < 10:
            centroids = np.stack([values[cluster == n].sum(axis=0) // (cluster == n).sum() if (cluster == n).any() else c for n, c in enumerate(centroids)])
    least = distances.min(axis=1)
    assert got.keys() == own.keys()
    for i, n, d in zip(ids, cluster, least):
        digest = hashlib.sha256(",".join(map(str, centroids[n].tolist())).encode()).hexdigest()
        assert tuple(got[i]) == (i, n, d, least[cluster == n].sum(), least.sum(), digest)


def test_few_vectors_make_few_clusters(spark):
    same = [(i, [0.5] * 64, 0) for i in range(3)]
    assert {(r.cluster, r.distance) for r in cluster_vectors(frame(spark, same)).collect()} == {(0, 0)}
    assert cluster_vectors(frame(spark, [])).count() == 0


def test_hilbert_curve_visits_neighbours():
    for dims, bits in ((2, 4), (3, 3), (5, 2)):
        points = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims), axis=-1).reshape(-1, dims)
        keys = hilbert(points, bits)
        assert sorted(keys) == list(range(len(points)))
        assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def true_neighbours(rows, every):
    own = {i: padded(v) for i, v, _ in rows if usable(v) and any(v)}
    ids, values = np.array(list(own)), np.stack(list(own.values()))
    for i in ids[ids % every == 0].tolist():
        distance = np.sqrt(((values - own[i]) ** 2).sum(axis=1))
        order = [n for n in np.lexsort((ids, distance)) if ids[n] != i][:10]
        yield i, [(int(ids[n]), distance[n]) for n in order]


def test_neighbours_in_one_block_are_exact(spark, rows):
    got = {}
    for r in nearest_neighbours(frame(spark, rows), F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, pytest.approx(r.score, abs=1e-12)))
    assert got == dict(true_neighbours(rows, 10))
    assert nearest_neighbours(frame(spark, []), F.lit(True)).count() == 0


def test_neighbours_on_curves_reach_their_recall(spark, monkeypatch):
    """Small blocks, so that windows are a small part of the vectors."""
    monkeypatch.setattr(neighbours, "BLOCK", 64)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 64))
    rows = [(i, centres[i % 40] + 0.3 * rng.normal(size=64), 0) for i in range(6000)]
    found = {(r.query_id, r.vec_id) for r in nearest_neighbours(frame(spark, rows), F.col("vec_id") % 50 == 0).collect()}
    want = {(i, n) for i, own in true_neighbours(rows, 50) for n, _ in own}
    assert len(found) == len(want) == 1200 and len(found & want) >= 0.9 * len(want)
