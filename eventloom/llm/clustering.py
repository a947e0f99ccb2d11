"""Centroid clustering over vectors compressed to one cell a dimension (a VA-file).

Each component is kept as the number of its cell, one of 256 between quantiles of a sample.
In every round lookup tables give, for each cell and centroid, the least and greatest share
in the squared distance; their sums enclose a vector's distance to each centroid.  (The
square of the vector's own length is the same for all centroids and left out, which makes
the intervals narrower.)  Only where the nearest centroid's interval overlaps another are
the vector's components fetched and the distances computed.

A centroid is the mean of its vectors, so a round also fetches the vectors that changed
their cluster, and moves them from one sum to the other.  The assignment before is found in
the same way from the centroids before, so rounds write nothing, and a lost executor costs
no more than its tasks.  Vectors lie beside their cells, as a join to fetch them would read
and move more.  All numbers are whole, so sums do not depend on their order.

Defined cases: vectors of another size, null ones and those with a null or not finite
component take no part, nor do those with a component of ``LARGEST`` or more after scaling,
whose distances might not fit into 64 bits.  Repeated rows count as often as they are
there.  With fewer vectors than clusters each is the first centroid of one.  Ties go to the
smaller cluster number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.llm.frames import map_batches, table
from eventloom.llm.vectors import matrix, within
from eventloom.session import materialize

CELLS, SAMPLE = 256, 10_000  # cells a dimension, and vectors that their borders are taken from
LARGEST = 1 << 26


def borders(sample: np.ndarray) -> np.ndarray:
    """Least value of each cell but the first, by dimension; the outermost cells hold what lies outside the sample."""
    inner = np.quantile(sample, np.linspace(0, 1, CELLS - 1), axis=0, method="nearest")
    return np.concatenate([inner[:-1], inner[-1:] + 1]).astype(np.int64).T


def cells_of(rows: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.stack([np.searchsorted(own, column, side="right") for own, column in zip(edges, rows.T)], axis=1).astype(np.uint8)


class Nearest:
    """The nearest of some centroids, from cells where they suffice."""

    def __init__(self, centroids: np.ndarray, edges: np.ndarray) -> None:
        self.centroids, self.squares = centroids, (centroids**2).sum(axis=1)
        outer = np.full((len(edges), 1), LARGEST)
        ends = np.stack([np.concatenate([-outer, edges], axis=1), np.concatenate([edges - 1, outer], axis=1)], axis=2)  # dimension, cell, least and greatest value
        shares = -2 * ends[:, :, :, None] * centroids.T[:, None, None, :]
        self.shares = np.concatenate([shares.min(axis=2), shares.max(axis=2)], axis=2)  # dimension, cell, least then greatest share for each centroid

    def distances(self, rows: np.ndarray) -> np.ndarray:
        """Squared distances less the square of each vector's length."""
        return self.squares - 2 * rows @ self.centroids.T

    def find(self, cells: np.ndarray, fetch) -> np.ndarray:
        """Number of the nearest centroid; ``fetch`` gives the components of the vectors at some places."""
        total = np.concatenate([self.squares, self.squares]) + np.zeros((len(cells), 1), dtype=np.int64)
        for shares, column in zip(self.shares, cells.T):
            total += shares[column]
        least, greatest = np.split(total, 2, axis=1)
        found = greatest.argmin(axis=1)
        open_ = np.flatnonzero((least <= greatest.min(axis=1, keepdims=True)).sum(axis=1) > 1)
        found[open_] = self.distances(fetch(open_)).argmin(axis=1)
        return found


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, size: int = 64, scale: int = 1024, seed: int = 3, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Cluster, squared distance and the sums of distances for every vector of ``size`` components.

    A component x counts as floor(scale * x).  The first centroids are the vectors whose
    ids, written after the seed, have the smallest SHA-256.
    """
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector"))
    rows = rows.where((F.size("vector") == size) & within(F.col("vector"), LARGEST / scale - 1))
    kind = rows.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"

    def whole(column: pa.ListArray) -> np.ndarray:
        return np.floor(scale * matrix(column, size)).astype(np.int64)

    drawn = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(drawn, "vector").limit(SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    if not len(first):
        return vectors.sparkSession.createDataFrame([], schema)
    sample = whole(first)
    edges = borders(sample)

    def compress(batch: pa.RecordBatch) -> pa.RecordBatch:
        own = whole(batch["vector"])
        flat = [pa.array([r.tobytes() for r in part], pa.binary()) for part in (cells_of(own, edges), own.astype(np.int32))]
        return pa.RecordBatch.from_arrays([batch["vec_id"], *flat], ["vec_id", "cells", "whole"])

    kept = materialize(map_batches(rows, compress, f"vec_id {kind}, cells binary, whole binary"), "cells")

    def opened(batch: pa.RecordBatch):
        """Cells of a batch, and a function that fetches vectors of it."""

        def fetch(places: np.ndarray) -> np.ndarray:
            return np.frombuffer(b"".join(batch["whole"].take(pa.array(places)).to_pylist()), dtype=np.int32).reshape(-1, size).astype(np.int64)

        return np.frombuffer(b"".join(batch["cells"].to_pylist()), dtype=np.uint8).reshape(-1, size), fetch

    def changes(before: Nearest | None, now: Nearest):
        """Sums of the components and number of vectors that each cluster gains or loses."""

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(now.centroids), size + 1), dtype=np.int64)
            for batch in batches:
                cells, fetch = opened(batch)
                new = now.find(cells, fetch)
                old = before.find(cells, fetch) if before else np.full(new.size, -1)
                moved = np.flatnonzero(new != old)
                own = np.concatenate([fetch(moved), np.ones((moved.size, 1), dtype=np.int64)], axis=1)
                for n in range(len(sums)):
                    sums[n] += own[new[moved] == n].sum(axis=0) - own[old[moved] == n].sum(axis=0)
            places = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(sums.ravel()[places])], ["place", "change"])

        return run

    centroids, before = sample[:clusters], None
    sums = np.zeros((len(centroids), size + 1), dtype=np.int64)
    for _ in range(rounds):
        now = Nearest(centroids, edges)
        found = kept.mapInArrow(changes(before, now), "place long, change long").groupBy("place").agg(F.sum("change").alias("change")).toArrow()
        sums.ravel()[found["place"].to_numpy()] += found["change"].to_numpy()
        counts = sums[:, -1:]
        before, centroids = now, np.where(counts > 0, sums[:, :-1] // np.maximum(counts, 1), centroids)

    last = Nearest(centroids, edges)

    def assign(batch: pa.RecordBatch) -> pa.RecordBatch:
        cells, fetch = opened(batch)
        cluster = last.find(cells, fetch)
        distance = ((fetch(np.arange(batch.num_rows)) - centroids[cluster]) ** 2).sum(axis=1)
        return pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    assigned = materialize(map_batches(kept, assign, f"vec_id {kind}, cluster int, distance long"), "clusters")
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    by_cluster = lambda values: F.element_at(F.array(*map(F.lit, values)), F.col("cluster") + 1)
    return assigned.select(
        "*",
        by_cluster([inertia.get(n, 0) for n in range(len(centroids))]).cast("long").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        by_cluster(digests).alias("centroid_sha256"),
    )


def embedding_clusters(spark, tables_dir: str) -> DataFrame:
    """Clusters of the table ``embeddings``."""
    return cluster_vectors(table(spark, tables_dir, "embeddings"))
