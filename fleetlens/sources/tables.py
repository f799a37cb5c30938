"""Declared schemas of the telemetry tables and how to read them.

A collector captures the monitoring views of every server in the fleet and
delivers each capture (a *snapshot*, identified by ``server_id, captured_at``)
as a batch of rows. The schemas below are declared, never inferred.

``FILLED`` lists the columns a valid row never leaves NULL; ``ALIKE`` lists,
per table, the columns whose equality means two rows are copies of one
delivery (so de-duplicating on them equals de-duplicating whole rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fleetlens.session import join_path

SNAPSHOT = ["server_id", "captured_at"]

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampNTZType(),
}


def _schema(spec: str) -> T.StructType:
    fields = []
    for item in spec.split(","):
        name, _, kind = item.strip().partition(" ")
        fields.append(T.StructField(name, _TYPES[kind.strip() or "bigint"], True))
    return T.StructType(fields)


SCHEMAS: dict[str, T.StructType] = {
    "sessions": _schema(
        "server_id, captured_at timestamp, session_id, login_name string, nt_user_name string, "
        "host_name string, program_name string, is_user_process boolean, login_time timestamp, status string"),
    "requests": _schema(
        "server_id, captured_at timestamp, session_id, request_id int, status string, start_time timestamp, "
        "command string, sql_handle string, plan_handle string, blocking_session_id, wait_type string, "
        "wait_time, cpu_time, total_elapsed_time, reads, writes, logical_reads, "
        "transaction_isolation_level int, percent_complete double, estimated_completion_time"),
    "connections": _schema(
        "server_id, captured_at timestamp, session_id, connection_id string, parent_connection_id string, "
        "connect_time timestamp, net_transport string, client_net_address string, client_tcp_port int"),
    "lock_requests": _schema(
        "server_id, captured_at timestamp, req_spid, rsc_type string, rsc_dbid int, rsc_objid, "
        "req_mode string, req_status string"),
    "query_stats": _schema(
        "server_id, captured_at timestamp, sql_handle string, plan_handle string, statement_start_offset int, "
        "statement_end_offset int, creation_time timestamp, last_execution_time timestamp, execution_count, "
        "total_worker_time, last_worker_time, min_worker_time, max_worker_time, total_physical_reads, "
        "total_logical_reads, max_physical_reads, max_logical_reads, total_elapsed_time, max_elapsed_time"),
    "sql_text": _schema("server_id, captured_at timestamp, handle string, text string"),
    "query_plans": _schema("server_id, captured_at timestamp, plan_handle string, query_plan string"),
    "plan_statements": _schema(
        "server_id, captured_at timestamp, plan_handle string, statement_start_offset int, statement_end_offset int, "
        "first_node_id int, last_node_id int"),
    "wait_stats": _schema(
        "server_id, captured_at timestamp, server_start_time timestamp, wait_type string, "
        "waiting_tasks_count, wait_time_ms, max_wait_time_ms, signal_wait_time_ms"),
    "db_objects": _schema(
        "server_id, object_id, schema_name string, name string, type string, type_desc string, "
        "create_date timestamp"),
    "index_stats": _schema(
        "server_id, captured_at timestamp, object_id, index_id int, index_name string, type_desc string, "
        "user_seeks, user_scans, user_lookups, user_updates, last_user_seek timestamp"),
    "missing_index_stats": _schema(
        "server_id, captured_at timestamp, group_handle, unique_compiles, user_seeks, user_scans, "
        "last_user_seek timestamp, avg_total_user_cost double, avg_user_impact double"),
    "missing_index_details": _schema(
        "server_id, captured_at timestamp, index_handle, index_group_handle, object_id, "
        "equality_columns string, inequality_columns string, included_columns string, statement string"),
}

# Columns that a valid delivered row never leaves NULL, per table.
FILLED: dict[str, list[str]] = {
    "sessions": ["captured_at", "is_user_process", "login_name", "login_time", "server_id", "session_id",
                 "status"],
    "requests": ["captured_at", "command", "cpu_time", "estimated_completion_time", "logical_reads",
                 "percent_complete", "reads", "request_id", "server_id", "session_id", "start_time", "status",
                 "total_elapsed_time", "transaction_isolation_level", "wait_time", "writes"],
    "connections": ["captured_at", "connect_time", "connection_id", "net_transport", "server_id"],
    "lock_requests": ["captured_at", "req_mode", "req_spid", "req_status", "rsc_dbid", "rsc_objid", "rsc_type",
                      "server_id"],
    "query_stats": ["captured_at", "creation_time", "execution_count", "last_execution_time", "last_worker_time",
                    "max_elapsed_time", "max_logical_reads", "max_physical_reads", "max_worker_time",
                    "min_worker_time", "plan_handle", "server_id", "sql_handle", "statement_end_offset",
                    "statement_start_offset", "total_elapsed_time", "total_logical_reads", "total_physical_reads",
                    "total_worker_time"],
    "sql_text": ["captured_at", "handle", "server_id"],
    "query_plans": ["captured_at", "plan_handle", "server_id"],
    "wait_stats": ["captured_at", "max_wait_time_ms", "server_id", "server_start_time", "signal_wait_time_ms",
                   "wait_time_ms", "wait_type", "waiting_tasks_count"],
    "db_objects": ["create_date", "name", "object_id", "schema_name", "server_id", "type", "type_desc"],
    "index_stats": ["captured_at", "index_id", "object_id", "server_id", "type_desc"],
    "missing_index_stats": ["avg_total_user_cost", "avg_user_impact", "captured_at", "group_handle", "server_id",
                            "unique_compiles", "user_scans", "user_seeks"],
    "missing_index_details": ["captured_at", "index_group_handle", "index_handle", "object_id", "server_id",
                              "statement"],
}

# The tables that are delivered regularly and ingested.
TELEMETRY_TABLES = list(FILLED)

# Columns whose equality marks two rows as copies of one delivery (empty: copies are legitimate).
ALIKE: dict[str, list[str]] = {
    "sessions": ["server_id", "captured_at", "session_id"],
    "requests": ["server_id", "captured_at", "session_id", "request_id"],
    "connections": ["server_id", "captured_at", "connection_id"],
    "lock_requests": [],
    "query_stats": ["server_id", "captured_at", "sql_handle", "plan_handle", "statement_start_offset",
                    "statement_end_offset"],
    "sql_text": ["server_id", "captured_at", "handle"],
    "query_plans": ["server_id", "captured_at", "plan_handle"],
    "wait_stats": ["server_id", "captured_at", "wait_type"],
    "db_objects": ["server_id", "object_id"],
    "index_stats": ["server_id", "captured_at", "object_id", "index_id"],
    "missing_index_stats": ["server_id", "captured_at", "group_handle"],
    "missing_index_details": ["server_id", "captured_at", "index_handle"],
}


def table_path(folder: str, name: str) -> str:
    return join_path(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a folder of Parquet tables (``<folder>/<name>.parquet``).

    Telemetry tables are read with their declared schema so that a delivery
    with drifting physical types fails loudly instead of silently widening.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, folder).requests``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
