"""Depth and root of every message in its thread, by following parent links.

Pointer doubling: every unresolved node keeps a pointer to an ancestor and
the number of steps to it. Each round joins the unresolved nodes with the
state of the node they point at: if that node is resolved, its depth and root
finish the answer; otherwise the pointer jumps to that node's pointer and the
steps add up. Chains of length L resolve in about log2(L) rounds of equi-joins
on (session_id, uuid). Nodes on a cycle, or leading into one, never reach a
resolved node; the loop stops at the first round that resolves nothing new and
leaves them NULL. Each round's state is checkpointed to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.session import materialize

col = F.col


def thread_nodes(events: DataFrame) -> DataFrame:
    """One node per (session_id, uuid); its parent is the greatest parent_uuid of its records."""
    rows = events.filter((col("session_id") != "") & (col("uuid") != ""))
    return rows.groupBy("session_id", "uuid").agg(F.max("parent_uuid").alias("parent_uuid"))


def thread_depths(events: DataFrame, max_rounds: int = 64) -> DataFrame:
    nodes = thread_nodes(events)
    known = nodes.select("session_id", col("uuid").alias("parent_uuid"), F.lit(True).alias("_parent_is_node"))
    linked = nodes.join(known, ["session_id", "parent_uuid"], "left")
    is_root = (col("parent_uuid") == "") | col("_parent_is_node").isNull()
    state = materialize(linked.select(
        "session_id", "uuid", "parent_uuid",
        F.when(is_root, F.lit(None)).otherwise(col("parent_uuid")).alias("ptr"),
        F.when(is_root, F.lit(0)).otherwise(F.lit(1)).cast("bigint").alias("steps"),
        F.when(is_root, F.lit(0)).cast("bigint").alias("depth"),
        F.when(is_root, col("uuid")).alias("root_uuid"),
    ))
    resolved_before = state.filter(col("root_uuid").isNotNull()).count()
    for _ in range(max_rounds):
        unresolved = state.filter(col("root_uuid").isNull())
        if unresolved.isEmpty():
            break
        target = state.select(
            "session_id", col("uuid").alias("ptr"), col("ptr").alias("_t_ptr"), col("steps").alias("_t_steps"),
            col("depth").alias("_t_depth"), col("root_uuid").alias("_t_root"),
        )
        stepped = unresolved.join(target, ["session_id", "ptr"]).select(
            "session_id", "uuid", "parent_uuid",
            F.when(col("_t_root").isNull(), col("_t_ptr")).alias("ptr"),
            (col("steps") + F.coalesce(col("_t_steps"), F.lit(0))).alias("steps"),
            F.when(col("_t_root").isNotNull(), col("steps") + col("_t_depth")).alias("depth"),
            col("_t_root").alias("root_uuid"),
        )
        state = materialize(state.filter(col("root_uuid").isNotNull()).unionByName(stepped))
        resolved_now = state.filter(col("root_uuid").isNotNull()).count()
        if resolved_now == resolved_before:
            break
        resolved_before = resolved_now
    return state.select("session_id", "uuid", "parent_uuid", "depth", "root_uuid")
