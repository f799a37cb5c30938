"""Follow "waits for" links to the end of each chain by pointer doubling.

Each node has at most one outgoing link (its blocker). Every round joins the
node table with itself once: a node whose current target is still walking
jumps to that target's target, so the distance covered doubles per round and
chains of any length finish in O(log length) rounds. Nodes that never reach
a node without a link lie on, or lead into, a loop; after more rounds than
links in their group their target lies on the loop and their running minimum
identifies it.

Each round's state is written as a Parquet table below the session's shared
checkpoint folder and read back, so the self-join's lineage does not double
with each round and a lost executor only repeats the current round.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fleetlens.session import join_path, work_dir


def walk_links(links: DataFrame, group: Sequence[str], node: str = "session_id", target: str = "blocker",
               max_rounds: int = 64) -> DataFrame:
    """Resolve every node's chain within its group.

    ``links`` holds one row per ``group + node`` with a non-NULL ``target``.
    Returns ``group, node, target, head, depth, in_cycle, cycle_id, on_node``:
    ``head`` is the first node on the chain without a link, ``depth`` the
    number of links followed; for nodes on or leading into a loop ``in_cycle``
    is true, ``on_node`` is a node on that loop and ``cycle_id`` the smallest
    node of the loop reached from it (meaningful for nodes on the loop).
    """
    group = list(group)
    spark = links.sparkSession
    folder = work_dir(spark, "chain-walk")

    def persist(df: DataFrame, step: int) -> tuple[DataFrame, int]:
        """Write one round's state and read it back; also return how many nodes are still walking.

        The count is observed while the round is written, so no separate job checks convergence.
        """
        path = join_path(folder, f"round-{step:03d}")
        seen = Observation(f"{folder.rsplit('/', 1)[-1]}-{step}")
        walking = F.count_if(~F.col("done") & (F.col("dist") <= F.col("__n")))
        df.observe(seen, walking.alias("walking")).write.mode("error").parquet(path)
        return spark.read.parquet(path), seen.get["walking"]

    n_links = links.groupBy(*group).agg(F.count(F.lit(1)).alias("__n"))
    state = (links.join(n_links, group)
             .select(*group, F.col(node).alias("node"), F.col(target).alias("target"),
                     F.col(target).alias("cur"), F.lit(1).cast("long").alias("dist"),
                     F.col(node).alias("low"), F.lit(False).alias("done"),
                     F.lit(None).cast(links.schema[node].dataType).alias("head"), "__n"))
    state, walking = persist(state, 0)
    for step in range(1, max_rounds + 1):
        if walking == 0:
            break
        look = state.select(*group, F.col("node").alias("cur"), F.col("cur").alias("c_cur"),
                            F.col("dist").alias("c_dist"), F.col("low").alias("c_low"),
                            F.col("done").alias("c_done"), F.col("head").alias("c_head"),
                            F.lit(True).alias("c_has"))
        j = state.join(look, [*group, "cur"], "left")
        done, has, c_done = F.col("done"), F.col("c_has").isNotNull(), F.coalesce(F.col("c_done"), F.lit(False))
        ends_here = ~done & ~has
        ends_next = ~done & has & c_done
        jumps = ~done & has & ~c_done
        state = j.select(
            *group, "node", "target",
            F.when(jumps, F.col("c_cur")).otherwise(F.col("cur")).alias("cur"),
            F.when(ends_next | jumps, F.col("dist") + F.col("c_dist")).otherwise(F.col("dist")).alias("dist"),
            F.when(jumps, F.least(F.col("low"), F.col("c_low"))).otherwise(F.col("low")).alias("low"),
            (done | ends_here | ends_next).alias("done"),
            F.when(ends_here, F.col("cur")).when(ends_next, F.col("c_head")).otherwise(F.col("head")).alias("head"),
            "__n")
        state, walking = persist(state, step)
    loop_low = state.where(~F.col("done")).select(*group, F.col("node").alias("cur"), F.col("low").alias("cycle_id"))
    return (state.join(loop_low, [*group, "cur"], "left")
            .select(*group, F.col("node").alias(node), F.col("target").alias(target),
                    F.when(F.col("done"), F.col("head")).alias("head"),
                    F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"),
                    (~F.col("done")).alias("in_cycle"),
                    F.when(~F.col("done"), F.col("cycle_id")).alias("cycle_id"),
                    F.when(~F.col("done"), F.col("cur")).alias("on_node")))
