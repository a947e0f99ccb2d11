"""Toxicity by the nearest labelled examples under exact TF-IDF cosine.

Documents are vectors over word stems (a word's first letters) that tell the two
classes apart in the labelled sample; weights are TF-IDF, lengths are one.  The
examples form an inverted index in which runs of examples make blocks, and every
stem keeps the largest weight it has in each block.  A query adds up those
maxima, visits blocks in order of that bound, and stops once no unseen block can
hold a nearer example than the k found: the result equals a full comparison.

The k nearest examples vote with their cosine as weight, against a fixed weight
for the prior, and a step curve fitted to the examples themselves (each voted on
by the others) turns votes into probabilities.  The nearest examples' ids are
returned as evidence.

The index is built from a bounded sample of the labelled rows (``sample`` of each
class, those with the smallest hash of their id) and sent to every task; every document is
scored in one pass without a shuffle.

Defined cases: null and empty texts, and texts that share no stem with any
example, have no neighbours and get the score of an empty vote.  Among equal
cosines the order of the index decides, which is the same in every run.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.llm.frames import in_fold, map_batches, table, texts_of
from eventloom.llm.quality import sample_rows

STEM = 8  # letters of a word that count; with fewer, toxic words and clean ones have stems in common
BLOCK = 64  # examples in a block
# ASCII characters other than letters part words; all characters beyond ASCII count as letters.
PARTS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def stems(text: str) -> list[str]:
    """First letters of every word, in order."""
    return [w[:STEM] for w in text.lower().encode("utf-8", "replace").translate(PARTS).decode().split()]


class Index:
    """Block-max inverted index over labelled examples."""

    def __init__(self, examples: list[tuple[int, dict[str, int], int]], share: float = 0.5, k: int = 8, least: float = 27.0) -> None:
        """``least``: chi-square that a stem's class difference must reach (about one in five million by chance)."""
        self.k = k
        examples = sorted(examples, key=lambda e: (-e[2], e[0]))
        self.ids = np.array([e[0] for e in examples], dtype=np.int64)
        self.labels = np.array([e[2] for e in examples], dtype=np.int64)
        n = np.array([(self.labels == 0).sum(), (self.labels == 1).sum()])
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        for _, words, label in examples:
            seen[label].update(words.keys())
        self.terms: dict[str, int] = {}
        idf = []
        for word in sorted(seen[0].keys() | seen[1].keys()):
            a, b = seen[0][word], seen[1][word]
            rest = (n[0] - a, n[1] - b)
            spread = float(n[0]) * n[1] * (a + b) * (rest[0] + rest[1])
            if spread and (b * rest[0] - a * rest[1]) ** 2 * float(n.sum()) / spread >= least:
                self.terms[word] = len(idf)
                idf.append(np.log(1 + n.sum() / (a + b)))
        self.idf = np.array(idf)
        # Votes count as if the classes had their share among all labels.
        self.weight = np.where(self.labels == 1, share / max(n[1], 1), (1 - share) / max(n[0], 1)) * n.sum()
        # Examples that share their heaviest stems stand together, which keeps the bounds of their blocks tight.
        vectors = [self.vector(words) for _, words, _ in examples]
        order = sorted(range(len(examples)), key=lambda i: (-self.labels[i], vectors[i][0][np.argsort(-vectors[i][1], kind="stable")].tolist(), i))
        vectors, self.ids, self.labels, self.weight = [vectors[i] for i in order], self.ids[order], self.labels[order], self.weight[order]
        self.blocks = -(-len(examples) // BLOCK)
        # The postings of a block lie together: weight of each stem in each of its examples, zero where it is absent.
        self.postings = np.zeros((self.blocks, len(idf), BLOCK), dtype=np.float32)
        for at, (found, weights) in enumerate(vectors):
            self.postings[at // BLOCK, found, at % BLOCK] = weights
        self.most = np.ascontiguousarray(self.postings.max(axis=2, initial=0).T)
        self.share = share
        self.steps: tuple[np.ndarray, np.ndarray] = (np.array([0.0]), np.array([share]))
        votes = np.array([self.vote(*self.nearest(*v, leave_out=at)) for at, v in enumerate(vectors)])
        if votes.size and n.min():
            self.steps = rising(votes, self.labels, self.weight)

    def vector(self, words: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
        found = sorted((t, c) for w, c in words.items() if (t := self.terms.get(w)) is not None)
        terms = np.array([t for t, _ in found], dtype=np.int64)
        weights = (1 + np.log(np.array([c for _, c in found], dtype=float))) * self.idf[terms] if found else np.zeros(0)
        return terms, (weights / max(np.linalg.norm(weights), 1e-12)).astype(np.float32)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, leave_out: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the k nearest examples that share a stem with the query."""
        best_at, best = np.zeros(0, dtype=np.int64), np.zeros(0)
        if not terms.size:
            return best_at, best
        bounds = weights @ self.most[terms]
        for block in np.argsort(-bounds, kind="stable").tolist():
            if bounds[block] <= 0 or best.size == self.k and bounds[block] <= best[-1] + 1e-6:
                break
            cosines = weights @ self.postings[block, terms]
            at = np.flatnonzero(cosines > 0)
            cosines, at = cosines[at], at + block * BLOCK
            if leave_out // BLOCK == block:
                cosines, at = cosines[at != leave_out], at[at != leave_out]
            best_at, best = np.concatenate([best_at, at]), np.concatenate([best, cosines])
            order = np.argsort(-best, kind="stable")[: self.k]
            best_at, best = best_at[order], best[order]
        return best_at, best

    def vote(self, at: np.ndarray, cosines: np.ndarray) -> float:
        """Share of label 1 among the neighbours, with half a neighbour's weight at the prior."""
        weights = cosines * self.weight[at]
        return float((weights @ self.labels[at] + 0.5 * self.share) / (weights.sum() + 0.5))

    def score(self, text: str) -> tuple[float, np.ndarray]:
        at, cosines = self.nearest(*self.vector(Counter([w for w in stems(text) if w in self.terms])))
        return float(np.interp(self.vote(at, cosines), *self.steps)), self.ids[at]


def rising(votes: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities that rise with the votes and fit the labels best (pool adjacent violators)."""
    pools: list[list[float]] = []  # weight, weighted label, sum of votes
    for v in np.unique(votes):
        own = votes == v
        w = float(weights[own].sum())
        pools.append([w, float(weights[own] @ labels[own]), w * v])
        while len(pools) > 1 and pools[-2][1] * pools[-1][0] >= pools[-1][1] * pools[-2][0]:
            last = pools.pop()
            pools[-1] = [x + y for x, y in zip(pools[-1], last)]
    p = np.array(pools)
    return p[:, 2] / p[:, 0], (p[:, 1] + 0.001) / (p[:, 0] + 0.002)


def train(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id", text_col: str = "text", sample: int = 2500) -> Index:
    """Index a bounded sample of the labelled documents."""
    rows, share = sample_rows(docs, labels, label_col, id_col, text_col, sample)

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [list(Counter(stems(t)).items()) for t in texts_of(batch["text"])]
        return pa.RecordBatch.from_arrays([batch["id"], batch["label"], pa.array(found, pa.map_(pa.string(), pa.int32()))], ["id", "label", "words"])

    got = map_batches(rows, count, "id long, label int, words map<string,int>").collect()
    return Index([(r["id"], r["words"], r["label"]) for r in got], share)


def score_toxicity(docs: DataFrame, index: Index, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Probability of label 1 for every document, and the ids of the examples it rests on, nearest first."""
    kind = docs.schema[id_col].dataType.simpleString()

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [index.score(t) for t in texts_of(batch["text"])]
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array([s for s, _ in found], pa.float64()), pa.array([e.tolist() for _, e in found], pa.list_(pa.int64()))],
            ["doc_id", "score", "evidence"],
        )

    return map_batches(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), score, f"doc_id {kind}, score double, evidence array<long>")


def document_toxicity(spark, tables_dir: str, folds: int = 4, fold: int = 2, least: float = 0.3) -> DataFrame:
    """Toxicity of every document, learned from the labelled rows outside the held-out fold."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    index = train(docs, labels.where(~in_fold(F.col("doc_id"), folds, fold)))
    out = score_toxicity(docs, index)
    return out.select("doc_id", in_fold(F.col("doc_id"), folds, fold).alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"), "evidence")
