"""Following parent pointers to their roots with pointer doubling.

Each round joins every node's current jump target with that target's own
jump, so the distance covered doubles: a chain of length ``d`` resolves in
``log2(d) + 1`` rounds, each one distributed join. A node whose walk revisits
a node never reaches a root; once every unresolved node has covered more
steps than there are nodes, the rest lie on or lead into a cycle. The state
is checkpointed to the shared checkpoint folder every round, so the plan
stays small and a lost executor does not replay earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimkit.sources.store import cut_lineage


def chain_roots(nodes: DataFrame, node: str, parent: str, max_rounds: int = 64) -> DataFrame:
    """Root of each node's parent chain: ``node, root, depth, root_parent``.

    ``parent`` is the raw pointer; a pointer to a missing node ends the chain
    there (``root_parent`` then keeps the dangling pointer). Nodes on or
    leading into a cycle get a NULL root and depth. ``nodes`` must hold one
    row per node.
    """
    n = nodes.select(F.col(node).alias("n"), F.col(parent).alias("raw_p")).where(F.col("n").isNotNull())
    ids = n.select(F.col("n").alias("_id"))
    known = n.join(ids, n["raw_p"] == ids["_id"], "left").select(
        "n", "raw_p", F.when(F.col("_id").isNotNull(), F.col("raw_p")).alias("p")
    )
    # A node is a root when it has no known parent; "jump_root" says whether
    # the node its jump points at is a root, which ends its walk.
    flags = known.select(F.col("n").alias("_r"), F.col("p").isNull().alias("_r_root"))
    state = known.join(flags, known["p"] == flags["_r"], "left").select(
        "n",
        "raw_p",
        F.coalesce(F.col("p"), F.col("n")).alias("jump"),
        F.when(F.col("p").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("dist"),
        F.coalesce(F.col("_r_root"), F.lit(True)).alias("jump_root"),
    )
    state = cut_lineage(state)
    total = state.count()
    for _ in range(max_rounds):
        if state.where(~F.col("jump_root") & (F.col("dist") <= total)).limit(1).count() == 0:
            break
        other = state.select(
            F.col("n").alias("_m"), F.col("jump").alias("_mj"), F.col("dist").alias("_md"), F.col("jump_root").alias("_mr")
        )
        state = cut_lineage(
            state.join(other, state["jump"] == other["_m"], "left").select(
                "n",
                "raw_p",
                F.when(F.col("jump_root"), F.col("jump")).otherwise(F.col("_mj")).alias("jump"),
                F.when(F.col("jump_root"), F.col("dist")).otherwise(F.col("dist") + F.col("_md")).alias("dist"),
                F.when(F.col("jump_root"), F.lit(True)).otherwise(F.col("_mr")).alias("jump_root"),
            )
        )
    ends = state.select(F.col("n").alias("_n"), F.col("raw_p").alias("_jp"))
    final = state.join(ends, state["jump"] == ends["_n"], "left")
    resolved = F.col("jump_root") & (F.col("dist") <= total)
    return final.select(
        F.col("n").alias(node),
        F.when(resolved, F.col("jump")).alias("root"),
        F.when(resolved, F.col("dist")).alias("depth"),
        F.when(resolved, F.col("_jp")).alias("root_parent"),
    )
