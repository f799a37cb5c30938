"""Collection quality and catalog views: key conflicts, dangling references,
missed captures, clean catalogs, the latest snapshot, a wide request fact
table, and index or schema changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.common import ntz_slot, once
from fleetlens.operators.compare import two_way_diff
from fleetlens.sources.tables import ALIKE, SNAPSHOT

S = SNAPSHOT


def _key_text(df: DataFrame, cols: list[str]) -> F.Column:
    parts = []
    for c in cols:
        kind = df.schema[c].dataType
        if isinstance(kind, (T.TimestampNTZType, T.TimestampType)):
            part = F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss.SSSSSS")
        else:
            part = F.col(c).cast("string")
        parts.append(F.coalesce(part, F.lit("")))
    return F.concat_ws("|", *parts)


def snapshot_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Identifying keys seen in two or more rows: repeated deliveries (one version) or conflicts.

    ``tables`` maps a table name to its rows; keys are the table's identifying
    columns. Keys are first counted on the key columns alone (a narrow,
    partially aggregated shuffle); whole rows are compared only for the few
    keys that repeat.
    """
    parts = []
    for name, df in tables.items():
        keys = ALIKE[name]
        repeated = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
                    .where(F.col("n_rows") >= 2))
        cond = [df[k].eqNullSafe(repeated[k]) for k in keys]
        rows = df.join(repeated.select(*keys), cond, "left_semi")
        versions = (rows.dropDuplicates().groupBy(*keys).agg(F.count(F.lit(1)).alias("n_versions")))
        vcond = [repeated[k].eqNullSafe(versions[k]) for k in keys]
        per_key = repeated.join(versions, vcond).select(*[repeated[k] for k in keys], "n_rows", "n_versions")
        parts.append(per_key.select(F.lit(name).alias("table_name"), _key_text(df, keys).alias("key_text"),
                                    "n_rows", "n_versions"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _orphans(relation: str, child: DataFrame, child_keys: list, parent: DataFrame, parent_keys: list[str]) -> DataFrame:
    names = [f"__k{i}" for i in range(len(parent_keys))]
    kids = child.select("server_id", *[(F.col(c) if isinstance(c, str) else c).alias(n)
                                       for c, n in zip(child_keys, names)])
    for n in names:
        kids = kids.where(F.col(n).isNotNull())
    parents = (parent.select("server_id", *[F.col(c).alias(n) for c, n in zip(parent_keys, names)]).distinct()
               .withColumn("__hit", F.lit(True)))
    return (kids.join(parents, ["server_id", *names], "left")
            .groupBy("server_id").agg(F.count(F.lit(1)).alias("n_rows"),
                                      F.count_if(F.col("__hit").isNull()).alias("n_orphans"))
            .select(F.lit(relation).alias("relation"), "server_id", "n_rows", "n_orphans"))


def orphan_references(t) -> DataFrame:
    """Per relation and server, referring rows and those whose target row is absent.

    ``t`` gives the tables as attributes (``t.requests`` and so on).
    """
    requests, sessions = t.requests, t.sessions
    lock_requests, query_stats = t.lock_requests, t.query_stats
    db_objects, mis, mid = t.db_objects, t.missing_index_stats, t.missing_index_details
    rels = [
        _orphans("requests.session_id", requests, ["captured_at", "session_id"], sessions,
                 ["captured_at", "session_id"]),
        _orphans("connections.session_id", t.connections, ["captured_at", "session_id"], sessions,
                 ["captured_at", "session_id"]),
        _orphans("lock_requests.req_spid", lock_requests, ["captured_at", "req_spid"], sessions,
                 ["captured_at", "session_id"]),
        _orphans("requests.blocking_session_id", requests.where(F.col("blocking_session_id") > 0),
                 ["captured_at", "blocking_session_id"], requests, ["captured_at", "session_id"]),
        _orphans("requests.sql_handle", requests, ["sql_handle"], t.sql_text, ["handle"]),
        _orphans("query_stats.sql_handle", query_stats, ["sql_handle"], t.sql_text, ["handle"]),
        _orphans("query_stats.plan_handle", query_stats, ["plan_handle"], t.query_plans, ["plan_handle"]),
        _orphans("lock_requests.rsc_objid", lock_requests.where(F.col("rsc_objid") > 0), ["rsc_objid"], db_objects,
                 ["object_id"]),
        _orphans("index_stats.object_id", t.index_stats, ["object_id"], db_objects, ["object_id"]),
        _orphans("missing_index_details.index_group_handle", mid, ["captured_at", "index_group_handle"], mis,
                 ["captured_at", "group_handle"]),
        _orphans("missing_index_details.object_id", mid, ["object_id"], db_objects, ["object_id"]),
    ]
    out = rels[0]
    for r in rels[1:]:
        out = out.unionByName(r)
    return out


# Collection cadence of the tables checked for missed captures, in minutes.
CADENCE_MINUTES = {"requests": 15, "query_stats": 60, "index_stats": 1440}


def snapshot_gaps(tables: dict[str, DataFrame]) -> DataFrame:
    """Capture slots missing from each server's cadence between its first and last capture."""
    parts = []
    for name, df in tables.items():
        minutes = CADENCE_MINUTES[name]
        slots = df.select("server_id", ntz_slot("captured_at", minutes).alias("slot_start")).distinct()
        span = slots.groupBy("server_id").agg(F.min("slot_start").alias("__lo"), F.max("slot_start").alias("__hi"))
        every = span.select("server_id", F.explode(F.sequence(
            "__lo", "__hi", F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes)))).alias("slot_start"))
        parts.append(every.join(slots, ["server_id", "slot_start"], "left_anti")
                     .select(F.lit(name).alias("table_name"), "server_id", "slot_start"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dedupe_object_catalog(db_objects: DataFrame) -> DataFrame:
    """One catalog row per server and object (repeated collections removed)."""
    return db_objects.dropDuplicates()


def latest_per_server(df: DataFrame, time_col: str = "captured_at") -> DataFrame:
    """Rows of each server's latest capture (the per-server maximum is a small aggregate joined back)."""
    last = df.groupBy("server_id").agg(F.max(time_col).alias(time_col))
    return df.join(last, ["server_id", time_col], "left_semi")


def latest_requests_snapshot(requests: DataFrame) -> DataFrame:
    """The distinct rows of each server's most recent request snapshot."""
    return latest_per_server(requests).dropDuplicates()


def request_facts(requests: DataFrame, sessions: DataFrame, connections: DataFrame) -> DataFrame:
    """Every distinct request with its session's login, host, program and user flag and its client address.

    The client address comes from the session's primary connection (no parent,
    smallest connection id), else its smallest connection id.
    """
    req = once(requests)
    sess = once(sessions, [*S, "session_id", "login_name", "host_name", "program_name", "is_user_process"])
    conn = (once(connections.where(F.col("session_id").isNotNull()),
                 [*S, "session_id", "connection_id", "parent_connection_id", "client_net_address"])
            .groupBy(*S, "session_id")
            .agg(F.min(F.struct(F.col("parent_connection_id").isNotNull().alias("child"),
                                F.col("connection_id").alias("id"),
                                F.col("client_net_address").alias("addr"))).alias("__c"))
            .select(*S, "session_id", F.col("__c.addr").alias("client_net_address")))
    return (req.join(sess, [*S, "session_id"], "left").join(conn, [*S, "session_id"], "left")
            .select(*req.columns, "login_name", "host_name", "program_name", "is_user_process",
                    "client_net_address"))


def index_changes_between_days(index_stats: DataFrame) -> DataFrame:
    """Per server, indexes added, dropped or renamed between its first and last daily snapshot."""
    cols = ["server_id", "object_id", "index_id", "index_name", "type_desc"]
    bounds = (index_stats.groupBy("server_id")
              .agg(F.min("captured_at").alias("__first"), F.max("captured_at").alias("__last"))
              .where(F.col("__first") != F.col("__last")))
    tagged = index_stats.select(*cols, "captured_at").join(bounds, "server_id")
    first = tagged.where(F.col("captured_at") == F.col("__first")).select(*cols)
    last = tagged.where(F.col("captured_at") == F.col("__last")).select(*cols)
    return two_way_diff(first, last, left_label="dropped", right_label="added")


def schema_drift_between_servers(db_objects: DataFrame) -> DataFrame:
    """Objects (schema, name, type) that only the reference server (smallest id) or only another server has."""
    key = ["schema_name", "name", "type"]
    objs = db_objects.select("server_id", *key).distinct()
    ref_id = objs.agg(F.min("server_id").alias("__ref"))
    servers = objs.select("server_id").distinct().crossJoin(F.broadcast(ref_id)) \
        .where(F.col("server_id") != F.col("__ref"))
    all_others = servers.agg(F.array_sort(F.collect_list("server_id")).alias("__all"))
    tagged = objs.crossJoin(F.broadcast(ref_id))
    ref_objs = tagged.where(F.col("server_id") == F.col("__ref")).select(*key)
    others = tagged.where(F.col("server_id") != F.col("__ref")).select("server_id", *key)
    server_only = others.join(ref_objs, key, "left_anti").select("server_id", *key,
                                                                 F.lit("server_only").alias("side"))
    holders = others.groupBy(*key).agg(F.collect_set("server_id").alias("__have"))
    missing = (ref_objs.join(holders, key, "left").crossJoin(F.broadcast(all_others))
               .select(F.explode(F.array_except("__all", F.coalesce("__have", F.array()))).alias("server_id"), *key))
    return server_only.unionByName(missing.withColumn("side", F.lit("reference_only")))


def index_names_per_table(index_stats: DataFrame, db_objects: DataFrame) -> DataFrame:
    """Per table in each server's latest index snapshot: index count and names joined in index order."""
    latest = once(latest_per_server(index_stats), ["server_id", "captured_at", "object_id", "index_id", "index_name"])
    named = F.when(F.col("index_name").isNotNull(), F.struct("index_id", "index_name"))
    per = latest.groupBy("server_id", "object_id").agg(
        F.count(F.lit(1)).alias("n_indexes"),
        F.array_join(F.transform(F.array_sort(F.collect_list(named)), lambda x: x["index_name"]), ",")
        .alias("index_names"))
    names = once(db_objects, ["server_id", "object_id", F.col("name").alias("table_name")])
    return per.join(names, ["server_id", "object_id"], "left").select(
        "server_id", "object_id", "table_name", "n_indexes", "index_names")
