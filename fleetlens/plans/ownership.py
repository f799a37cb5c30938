"""Who causes the load, and which batches take tables in an order that invites deadlocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.common import latest_text, once
from fleetlens.functions.text import named_pairs, simple_lower
from fleetlens.plans.tables import user_tables
from fleetlens.plans.workload import query_stats_deltas

BATCH = ["server_id", "sql_handle"]
PAIR = ["server_id", "object_a", "object_b"]


def charge_cpu_to_logins(query_stats: DataFrame, requests: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each server's whole CPU, split among the logins whose requests ran the statements.

    The counters know all CPU but no login, and the requests seen at each capture know who runs what. A handle's CPU is
    split in proportion to its requests; what no known login was seen to run is charged to NULL.
    """
    cost = query_stats_deltas(query_stats).groupBy(*BATCH).agg(F.sum("worker_time").alias("cost"))
    snapshot = ["server_id", "captured_at", "session_id"]
    runs = once(requests.where(F.col("sql_handle").isNotNull()), [*snapshot, "request_id", "sql_handle"])
    seen = runs.join(once(sessions, [*snapshot, "login_name"]), snapshot, "left").groupBy(*BATCH, "login_name").agg(
        F.count("*").alias("seen"))
    all_seen = seen.groupBy(*BATCH).agg(F.sum("seen").alias("all_seen"))
    parts = cost.join(all_seen, BATCH, "left").join(seen, BATCH, "left").withColumn(
        "part", F.coalesce(F.col("cost") * F.col("seen") / F.col("all_seen"), F.col("cost").cast("double")))
    total = cost.groupBy("server_id").agg(F.sum("cost").alias("total"))
    return parts.groupBy("server_id", "login_name").agg(
        F.count("*").alias("statements"), F.sum("part").alias("worker_time")).join(total, "server_id").select(
        "server_id", "login_name", "statements", "worker_time",
        F.try_divide("worker_time", "total").alias("share"))


def table_orders(query_stats: DataFrame, sql_text: DataFrame, db_objects: DataFrame) -> DataFrame:
    """Every batch with each two tables that it names, where other batches name them the other way round.

    ``a_first`` tells which of the two the batch names first. Tables that the same words name have no order.
    """
    texts = latest_text(sql_text, "handle", "text", wanted=query_stats.select("server_id", F.col("sql_handle").alias("handle")),
                        out_key="sql_handle")
    named = texts.select(*BATCH, F.posexplode(named_pairs("text")).alias("place", "named"))
    tables = user_tables(db_objects).select("server_id", "object_id", F.struct(
        simple_lower("schema_name").alias("schema"), simple_lower("name").alias("name")).alias("named"))
    used = named.join(tables, ["server_id", "named"]).groupBy(*BATCH, "object_id").agg(F.min("place").alias("place"))
    pairs = used.toDF(*BATCH, "object_a", "place_a").join(used.toDF(*BATCH, "object_b", "place_b"), BATCH).where(
        "object_a < object_b AND place_a <> place_b").select(
        *PAIR, "sql_handle", (F.col("place_a") < F.col("place_b")).alias("a_first")).checkpoint()
    both = pairs.groupBy(*PAIR).agg(F.count_distinct("a_first").alias("orders")).where("orders = 2")
    return pairs.join(both, PAIR, "left_semi")


def lock_order_conflicts(orders: DataFrame, db_objects: DataFrame) -> DataFrame:
    """Pairs of tables used in both orders, with the number of batches for each; ``orders`` comes from ``table_orders``."""
    out = orders.groupBy(*PAIR).agg(F.count_if("a_first").alias("a_first"), F.count_if(~F.col("a_first")).alias("b_first"))
    names = user_tables(db_objects).select("server_id", "object_id", F.concat_ws(".", "schema_name", "name").alias("name"))
    for side in "ab":
        out = out.join(names.toDF("server_id", f"object_{side}", f"name_{side}"), ["server_id", f"object_{side}"])
    return out.select(*PAIR, "name_a", "name_b", "a_first", "b_first")
