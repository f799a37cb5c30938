"""Ingest delivered telemetry files into clean tables.

Each table is read with its declared schema. Rows missing a value in a column
that is always filled go to a quarantine table (as JSON, with the table name);
valid rows are de-duplicated (except lock rows, where identical rows are
separate locks) and appended to tables partitioned by server and capture day.
Rows that an earlier delivery brought stay. Only what is new is appended: rows
that the clean table lacks or, for lock and quarantined rows, those of files
that were not loaded before. So running the job again on the same deliveries
changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.session import join_path
from fleetlens.sources.sinks import CAPTURE_DATE, read_written, with_capture_date, write_partitioned
from fleetlens.sources.tables import ALIKE, FILLED, TELEMETRY_TABLES, read_table

KEEP_COPIES = {"lock_requests"}
DELIVERED_FILE = "delivered_file"


def validity(name: str) -> F.Column:
    cond = F.lit(True)
    for c in FILLED[name]:
        cond = cond & F.col(c).isNotNull()
    return cond


def clean_rows(df: DataFrame, name: str) -> DataFrame:
    """Valid rows, once each. Copies are rare, so rows are dealt by key before they are compared, not collected first."""
    valid = df.where(validity(name))
    return valid if name in KEEP_COPIES else valid.repartition(*ALIKE[name]).dropDuplicates()


def quarantined_rows(df: DataFrame, name: str) -> DataFrame:
    fields = [c for c in df.columns if c != DELIVERED_FILE]
    return df.where(~validity(name)).select(F.to_json(F.struct(*fields)).alias("row"), DELIVERED_FILE)


def with_delivered_file(df: DataFrame) -> DataFrame:
    """Name each row's file by path and time of writing, so that a new file under an old name counts as new."""
    return df.withColumn(DELIVERED_FILE, F.concat_ws(
        "@", "_metadata.file_path", F.unix_micros("_metadata.file_modification_time").cast("string")))


def append_delivered(spark: SparkSession, rows: DataFrame, path: str, partition_by: list[str]) -> None:
    """Append what the table at ``path`` lacks: files not loaded before, or new rows where no file is named."""
    written = read_written(spark, path, rows.schema)
    if partition_by:
        written = written.join(rows.select(*partition_by).distinct(), partition_by, "left_semi")
    written = written.select(*rows.columns)
    if DELIVERED_FILE in rows.columns:
        keys = [*partition_by, DELIVERED_FILE]
        new = rows.join(written.select(*keys).distinct(), keys, "left_anti").select(*rows.columns)
    else:
        new = rows.subtract(written)
    write_partitioned(new, path, partition_by, mode="append")


def ingest_telemetry(spark: SparkSession, source: str, target: str,
                     tables: Sequence[str] = TELEMETRY_TABLES, parallel_jobs: int = 4) -> DataFrame:
    """Load, validate, de-duplicate and write every table; return per-table row counts.

    ``source`` holds the delivered files (``<table>.parquet`` per table);
    clean tables go to ``target/clean/<table>`` and rejected rows to
    ``target/quarantine``. ``rows_read`` counts this delivery; the other two
    counts are those of the whole written tables, which Spark answers from file
    footers. Tables are independent, so up to ``parallel_jobs`` of them are
    processed at once.
    """
    def ingest(name: str) -> tuple[str, int, int, int]:
        raw = read_table(spark, source, name)
        delivered = with_delivered_file(raw)
        clean = clean_rows(delivered if name in KEEP_COPIES else raw, name)
        parts = ["server_id"]
        if "captured_at" in raw.columns:
            clean, parts = with_capture_date(clean), ["server_id", CAPTURE_DATE]
        clean_path = join_path(target, "clean", name)
        append_delivered(spark, clean, clean_path, parts)
        rejected, rejected_path = quarantined_rows(delivered, name), join_path(target, "quarantine", f"table_name={name}")
        append_delivered(spark, rejected, rejected_path, [])
        return (name, raw.count(), read_written(spark, rejected_path, rejected.schema).count(),
                read_written(spark, clean_path, clean.schema).count())

    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        summary = list(pool.map(ingest, tables))
    return spark.createDataFrame(summary, "table_name string, rows_read bigint, rows_quarantined bigint, "
                                          "rows_written bigint")
