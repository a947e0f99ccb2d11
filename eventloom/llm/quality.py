"""Quality classifier: naive Bayes features with a linear support vector machine.

Each document becomes the set of its hashed byte n-grams and of the runs of
repeated words in it.  Every indicator is scaled by the log ratio of its
frequency in the two classes, the vector is brought to length one, and a linear
hinge-loss model is fitted to it by dual coordinate descent.  A logistic curve
fitted to documents the model has not seen turns margins into probabilities.

The model is fitted on a bounded sample of the labelled rows (``sample`` rows of
each class, those with the smallest hash of their id), so fitting costs the same
at every size; scoring reads each document once and shuffles nothing.

Defined cases: null and empty texts get the score of a text without features;
rows with a null id or label are scored but never learned from; if a class has no
labelled rows, every document gets the share of label 1 among the labels (0.5
without any).
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.llm.frames import in_fold, map_batches, table, texts_of

BITS = 18
REPEATS = 4  # longest run of repeated words that has a feature of its own
SIZE = (1 << BITS) + REPEATS


class Features:
    """Distinct hashed n-grams of a text; one instance serves a whole task."""

    def __init__(self) -> None:
        self.seen = np.zeros(1 << BITS, dtype=np.int64)

    def __call__(self, text: str) -> np.ndarray:
        raw = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8).astype(np.uint32)
        grams = [raw, (raw[:-1] | raw[1:] << 8) + 0x1000000, (raw[:-2] | raw[1:-1] << 8 | raw[2:] << 16) + 0x2000000]
        keys = (np.concatenate(grams) * np.uint32(2654435761)) >> np.uint32(32 - BITS)
        order = np.arange(keys.size)
        self.seen[keys] = order
        keys = keys[self.seen[keys] == order].astype(np.int64)
        words = text.split()
        again = bytes(map(eq, words, words[1:]))
        runs = [(1 << BITS) + n for n in range(REPEATS) if b"\x01" * (n + 1) in again]
        return np.concatenate([keys, np.array(runs, dtype=np.int64)])


class Model:
    """Weights over hashed features and the logistic curve over margins."""

    def __init__(self, weights: np.ndarray, scale: np.ndarray, slope: float, offset: float) -> None:
        self.weights, self.scale, self.slope, self.offset = weights, scale, slope, offset
        self.direct = (weights * scale).astype(np.float32)
        self.squares = (scale * scale).astype(np.float32)

    def margin(self, keys: np.ndarray) -> float:
        return float(self.direct[keys].sum()) / max(float(self.squares[keys].sum()), 1e-12) ** 0.5

    def score(self, keys: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(keys) + self.offset, -30, 30))))


def descend(rows: list[tuple[np.ndarray, np.ndarray]], signs: np.ndarray, cost: float, passes: int) -> np.ndarray:
    """Minimise the hinge loss of unit-length rows (keys, values) one dual variable at a time."""
    weights, alpha = np.zeros(SIZE), np.zeros(len(rows))
    share = np.where(signs > 0, (signs > 0).mean(), (signs < 0).mean())
    most = cost * 0.5 / share  # both classes carry the same total cost
    rng = np.random.default_rng(7)
    for _ in range(passes):
        moved = 0.0
        for i in rng.permutation(len(rows)):
            keys, values = rows[i]
            slope = signs[i] * (weights[keys] @ values) - 1
            new = min(max(alpha[i] - slope, 0.0), most[i])
            if new != alpha[i]:
                weights[keys] += (new - alpha[i]) * signs[i] * values
                moved = max(moved, abs(new - alpha[i]))
                alpha[i] = new
        if moved < 1e-3:
            break
    return weights


def logistic(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the curve from margin to probability, by Newton steps with a little shrinkage."""
    x = np.column_stack([margins, np.ones_like(margins)])
    target = np.where(labels > 0, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((1 - labels).sum() + 2))
    beta = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        grad = x.T @ (p - target) + 1e-3 * beta
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), grad)
        beta -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return float(beta[0]), float(beta[1])


def fit(features: list[np.ndarray], labels: np.ndarray, weight_of_1: float = 0.5, cost: float = 1.0, passes: int = 20) -> Model:
    """Fit ratios and model on four fifths of the rows and the probability curve on the rest.

    ``weight_of_1`` is the share of label 1 among all labelled rows, to which the
    curve's offset is shifted where the sample holds another share.
    """
    labels = np.asarray(labels, dtype=float)
    if labels.size == 0 or labels.min() == labels.max():
        p = float(labels.mean()) if labels.size else 0.5
        return Model(np.zeros(SIZE), np.zeros(SIZE), 0.0, float(np.log((p + 1e-3) / (1 - p + 1e-3))))
    order = np.random.default_rng(5).permutation(len(labels))
    held = np.zeros(len(labels), dtype=bool)
    for label in (0, 1):
        held[order[labels[order] == label][::5]] = (labels == label).sum() > 4
    counts = np.ones((2, SIZE))
    for keys, label, out in zip(features, labels, held):
        if not out:
            counts[int(label)][keys] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    rows = [(keys, ratio[keys] / max(np.linalg.norm(ratio[keys]), 1e-12)) for keys in features]
    learn = np.flatnonzero(~held)
    weights = descend([rows[i] for i in learn], np.where(labels[learn] > 0, 1.0, -1.0), cost, passes)
    test = np.flatnonzero(held) if held.any() else learn
    slope, offset = logistic(np.array([weights[rows[i][0]] @ rows[i][1] for i in test]), labels[test])
    share = labels.mean()
    offset += np.log(weight_of_1 / (1 - weight_of_1)) - np.log(share / (1 - share)) if 0 < weight_of_1 < 1 else 0
    return Model(weights, ratio, slope, offset)


def sample_rows(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str, text_col: str, sample: int) -> tuple[DataFrame, float]:
    """Texts and labels of at most ``sample`` rows of each class, and the share of label 1 among all labels."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("id is not null and label in (0, 1)")
    share = known.agg(F.avg("label")).first()[0]
    picked = [r for label in (0, 1) for r in known.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(sample).collect()]
    chosen = F.broadcast(docs.sparkSession.createDataFrame(picked, "id long, label int"))  # at most two samples of ids
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(chosen, "id").select("id", "text", "label"), share if share is not None else 0.5


def train(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text", sample: int = 2500) -> Model:
    """Fit the model on a bounded sample of the labelled documents."""
    rows, share = sample_rows(docs, labels, label_col, id_col, text_col, sample)

    def extract(batch: pa.RecordBatch) -> pa.RecordBatch:
        features = Features()
        keys = [np.sort(features(t)).astype(np.int32).tobytes() for t in texts_of(batch["text"])]
        return pa.RecordBatch.from_arrays([batch["id"], batch["label"], pa.array(keys, pa.binary())], ["id", "label", "keys"])

    got = sorted(map_batches(rows, extract, "id long, label int, keys binary").collect(), key=lambda r: (r["id"], bytes(r["keys"])))
    return fit([np.frombuffer(r["keys"], dtype=np.int32).astype(np.int64) for r in got], np.array([r["label"] for r in got]), share)


def scorer(model: Model):
    """A function from a batch's text column to scores; the model in it takes a few MB, fixed by ``BITS``."""
    state: list[Features] = []

    def scores(column: pa.Array) -> np.ndarray:
        if not state:
            state.append(Features())
        return np.array([model.score(state[0](t)) for t in texts_of(column)])

    return scores


def score_quality(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Probability of label 1 for every document: id and ``score``."""
    scores = scorer(model)
    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")),
        lambda b: pa.RecordBatch.from_arrays([b["doc_id"], pa.array(scores(b["text"]))], ["doc_id", "score"]),
        f"doc_id {kind}, score double",
    )


def keep_good(docs: DataFrame, model: Model, text_col: str = "text", least: float = 0.3) -> DataFrame:
    """The documents that score at least ``least``, all their columns unchanged."""
    scores = scorer(model)
    return docs.mapInArrow(lambda batches: (b.filter(pa.array(scores(b[text_col]) >= least)) for b in batches if b.num_rows), docs.schema)


def document_quality(spark, tables_dir: str, folds: int = 5, least: float = 0.3) -> DataFrame:
    """Quality of every document, learned from the labelled rows outside the held-out fold."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    model = train(docs, labels.where(~in_fold(F.col("doc_id"), folds, 0)))
    out = score_quality(docs, model)
    return out.select("doc_id", in_fold(F.col("doc_id"), folds, 0).alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def drop_poor_documents(spark, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: leave out documents that the classifier rejects."""
    labels = table(spark, tables_dir, "labels").where(~in_fold(F.col("doc_id"), 5, 0))
    return keep_good(docs, train(docs, labels))
