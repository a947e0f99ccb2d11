"""Resolving parent chains in a forest stored as an adjacency list.

``resolve_chains`` finds, for every node, the first terminal reached by
following parent links and the number of non-terminal nodes passed on the way.
It uses pointer doubling: each round joins the unresolved nodes with the
node table once, so every pointer jumps twice as far as in the round before,
and a chain of length L resolves in about log2(L) rounds, whatever L is.

A chain that reaches an absent id ends unresolved at once.  Cycles are found
without walking them: on a chain that does end, the unresolved node nearest
the end always points at a resolved node, so every round resolves at least
one node while such chains remain.  A round that resolves nothing therefore
leaves only nodes on or leading into cycles, and they end unresolved; the
number of rounds depends on the longest chain, not on the size of the forest.

Every round's state is written once as a Parquet table under the session's
checkpoint folder and read back, which cuts the lineage (and the plan) of the
iteration while computing the round's join only once; a lost executor then
costs a re-read of the last round, not a replay of all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.session import join_path, work_dir


def resolve_chains(nodes: DataFrame, terminals: DataFrame) -> DataFrame:
    """Resolve ``nodes(id, parent)`` against ``terminals(id)``.

    Returns ``id, terminal, passed``: ``terminal`` is the first terminal id
    on the chain above ``id`` and ``passed`` the number of nodes between
    (0 when the parent is a terminal); both NULL for chains ending at an
    absent id or in a cycle.  Node and terminal ids must be disjoint.
    """
    term = terminals.select(F.col("id").alias("_tid")).distinct()
    node_ids = nodes.select(F.col("id").alias("_nid"))

    # Classify each node's parent: a terminal, another node, or nothing.
    start = (
        nodes.join(term, nodes["parent"] == term["_tid"], "left")
        .join(node_ids, nodes["parent"] == node_ids["_nid"], "left")
        .select(
            "id",
            F.col("parent").alias("ptr"),
            F.lit(0).cast("bigint").alias("passed"),
            F.col("_tid").alias("terminal"),
            (F.col("_tid").isNotNull() | F.col("_nid").isNull()).alias("done"),
        )
    )
    folder = work_dir(nodes.sparkSession, "chains")
    state = _settle(start, join_path(folder, "round-0"))
    remaining = _unresolved(state)
    round_no = 0
    while remaining:
        round_no += 1
        active = state.where(~F.col("done"))
        b = state.select(
            F.col("id").alias("_bid"),
            F.col("ptr").alias("_bptr"),
            F.col("passed").alias("_bpassed"),
            F.col("terminal").alias("_bterm"),
            F.col("done").alias("_bdone"),
        )
        jumped = active.join(b, active["ptr"] == b["_bid"], "left")
        resolved_ahead = F.coalesce(F.col("_bdone"), F.lit(True))
        stepped = jumped.select(
            "id",
            F.when(resolved_ahead, F.col("ptr")).otherwise(F.col("_bptr")).alias("ptr"),
            (F.col("passed") + 1 + F.col("_bpassed")).alias("passed"),
            F.when(resolved_ahead, F.col("_bterm")).alias("terminal"),
            resolved_ahead.alias("done"),
        )
        state = _settle(state.where("done").unionByName(stepped), join_path(folder, f"round-{round_no}"))
        now = _unresolved(state)
        if now == remaining:
            break
        remaining = now
    return state.select(
        "id",
        "terminal",
        F.when(F.col("terminal").isNotNull(), F.col("passed")).alias("passed"),
    )


def _settle(state: DataFrame, path: str) -> DataFrame:
    """Write one round's state and read it back as a plan with no lineage."""
    state.write.parquet(path)
    return state.sparkSession.read.parquet(path)


def _unresolved(state: DataFrame) -> int:
    return state.where(~F.col("done")).count()
