"""Connected components of links between 64-bit keys.

Every round hangs each key under the smallest key it is linked to, first from its
larger neighbours and then among its smaller ones; rounds halve the depth of the
trees until only stars are left.  Links are pre-aggregated by their smaller end,
joins on a key with many links are left to adaptive execution to split, and each
round is written to the shared work folder, so a lost executor costs a re-read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.session import materialize


def _lowest(links: DataFrame, both_ways: bool) -> DataFrame:
    """For every key the smallest key among itself and its neighbours."""
    ends = links.select("a", "b")
    if both_ways:
        ends = ends.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return ends.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("key"), F.least("a", "low").alias("low"))


def connected(links: DataFrame) -> DataFrame:
    """Smallest key (``root``) of the component of every linked key (``key``), except for the roots themselves.

    ``links`` has columns a and b of type long; repeated links and links of a key
    with itself are allowed.  An empty table gives an empty result.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links, last = materialize(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == last or not state[0]:
            return links.select(F.col("a").alias("key"), F.col("b").alias("root"))
        last = state
        # Larger neighbours move under the smallest neighbour ...
        ends = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moved = ends.where("b > a").join(_lowest(links, True), F.col("a") == F.col("key")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        moved = materialize(moved.where("a > b").distinct(), "links")
        # ... then a key's smaller neighbours move under the smallest of them.
        under = moved.join(_lowest(moved, False), F.col("a") == F.col("key"))
        stars = under.select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        links = materialize(stars.where("a > b").distinct(), "links")
