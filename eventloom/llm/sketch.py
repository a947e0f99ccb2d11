"""A bit map of 64-bit keys, small enough to send to every task.

It lets a second pass over the documents leave out what cannot matter before it is
shuffled.  A key that was put in is always found; others are found by chance, more
often the fuller the map, which costs work but never changes a result.  Its size
follows the number of keys up to ``MOST_BITS``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_BITS = 28  # 32 MB
PAGE = 1 << 13  # bits that are gathered together


class BitMap:
    def __init__(self, bits: int, data: np.ndarray) -> None:
        self.mask, self.data = np.uint64((1 << bits) - 1), data

    def holds(self, keys: np.ndarray) -> np.ndarray:
        slots = keys.astype(np.int64).view(np.uint64) & self.mask
        return (self.data[(slots >> np.uint64(3)).astype(np.int64)] >> (slots & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def bit_map(keys: DataFrame) -> BitMap:
    """Bit map of the column ``key`` (long); each page is put together in one task and sent to the driver once."""
    bits = min(MOST_BITS, max(16, (16 * keys.count()).bit_length()))
    slots = keys.select(F.col("key").bitwiseAND(F.lit((1 << bits) - 1)).alias("slot")).withColumn("page", F.floor(F.col("slot") / PAGE))

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages: dict[int, np.ndarray] = {}
        for batch in batches:
            slot = np.unique(batch["slot"].to_numpy())
            found, first = np.unique(slot // PAGE, return_index=True)
            for page, own in zip(found.tolist(), np.split(slot, first[1:])):
                pages.setdefault(page, np.zeros(PAGE, dtype=bool))[own % PAGE] = True
        yield pa.RecordBatch.from_arrays([pa.array(list(pages), pa.int64()), pa.array([np.packbits(p, bitorder="little").tobytes() for p in pages.values()], pa.binary())], ["page", "bits"])

    data = np.zeros((1 << bits) // 8, dtype=np.uint8)
    for row in slots.repartition("page").mapInArrow(gather, "page long, bits binary").toLocalIterator():
        data[row["page"] * PAGE // 8 : (row["page"] + 1) * PAGE // 8] |= np.frombuffer(row["bits"], dtype=np.uint8)
    return BitMap(bits, data)
