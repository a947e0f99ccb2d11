"""Language identification: multinomial naive Bayes over hashed character n-grams.

Counts of hashed n-grams are gathered from every labelled document: each task
adds up its own batches, so only (language, bucket, count) rows are shuffled.
The log-probability matrix has a fixed number of buckets for each language and
is broadcast; a document is scored by adding the rows of its n-grams.

Defined cases: a text that is null or has no letter gets ``und`` with score 0.
Documents with a null language are never learned from.  Without any labelled
document every prediction is ``und``.  Equal scores go to the language that
comes first in the alphabet.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.llm.frames import in_fold, map_batches, table, texts_of

BITS = 15
UNKNOWN = "und"


def buckets(text: str) -> np.ndarray:
    """Hashed trigrams and 4-grams of the characters of the lower-case text, with repeats."""
    raw = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), dtype=np.uint32)
    three = (raw[:-2] * np.uint32(0x85EBCA6B) + raw[1:-1]) * np.uint32(0xC2B2AE35) + raw[2:]
    four = three[:-1] * np.uint32(31) + raw[3:] * np.uint32(0x9E3779B1)
    return np.concatenate([three * np.uint32(2654435761), four * np.uint32(2246822519)]) >> np.uint32(32 - BITS)


def train(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> tuple[list[str], np.ndarray]:
    """Languages in alphabetical order and the matrix (bucket, language) of log probabilities."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), texts_of(batch["text"])):
                if lang not in sums:
                    sums[lang] = np.zeros(1 << BITS, dtype=np.int64)
                sums[lang] += np.bincount(buckets(text), minlength=1 << BITS)
        for lang, total in sums.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * used.size), pa.array(used), pa.array(total[used])], ["lang", "bucket", "n"])

    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null")
    # As many rows as languages times buckets at most.
    got = rows.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(set(got["lang"].to_pylist()))
    sums = np.full((1 << BITS, len(names)), 0.5)
    if names:
        sums[got["bucket"].to_numpy(), np.searchsorted(np.array(names, dtype=object), got["lang"].to_pylist())] += got["n"].to_numpy()
    return names, np.log(sums / sums.sum(axis=0)).astype(np.float32)


def identify(docs: DataFrame, names: list[str], logs: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predicted language and its posterior probability (n-grams weighted as if independent) for every document."""
    kind = docs.schema[id_col].dataType.simpleString()

    def predict(batch: pa.RecordBatch) -> pa.RecordBatch:
        langs, scores = [], []
        for text, letters in zip(texts_of(batch["text"]), batch["letters"].to_pylist()):
            if not letters or not names:
                langs.append(UNKNOWN)
                scores.append(0.0)
                continue
            found = buckets(text)
            # Overlapping n-grams repeat each other's evidence: their mean, scaled by a root of the length, keeps short texts unsure.
            total = logs[found].sum(axis=0, dtype=np.float64) / found.size**0.5
            odds = np.exp(total - total.max())
            best = int(odds.argmax())
            langs.append(names[best])
            scores.append(float(odds[best] / odds.sum()))
        return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    text = F.col(text_col)
    return map_batches(
        docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.coalesce(text.rlike("\\p{L}"), F.lit(False)).alias("letters")),
        predict,
        f"doc_id {kind}, lang_pred string, score double",
    )


def document_languages(spark, tables_dir: str, folds: int = 4, fold: int = 2) -> DataFrame:
    """Language of every document, learned from the rows outside the held-out fold."""
    docs = table(spark, tables_dir, "documents")
    held_out = in_fold(F.col("doc_id"), folds, fold)
    names, logs = train(docs.where(~held_out))
    return identify(docs, names, logs).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
