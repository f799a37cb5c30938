"""Writing tables partitioned by server and capture day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAPTURE_DATE = "capture_date"


def with_capture_date(df: DataFrame, time_col: str = "captured_at") -> DataFrame:
    return df.withColumn(CAPTURE_DATE, F.to_date(F.col(time_col)))


def write_partitioned(df: DataFrame, path: str, partition_by: list[str], mode: str = "overwrite",
                      max_records_per_file: int = 5_000_000, replace_all: bool = False) -> None:
    """Write Parquet partitioned by ``partition_by``.

    Rows of one partition value are brought together first, so the number of
    files follows the data and not the number of tasks; adaptive execution
    splits a hot value over several tasks by its measured size. Overwrite mode
    replaces just the partitions present in ``df`` (dynamic overwrite), or with
    ``replace_all`` everything written to ``path`` before.
    """
    writer = df.hint("rebalance", *partition_by).write if partition_by else df.write
    writer = (writer.mode(mode).option("partitionOverwriteMode", "static" if replace_all else "dynamic")
              .option("maxRecordsPerFile", max_records_per_file))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_by_server_day(df: DataFrame, path: str, time_col: str = "captured_at", mode: str = "overwrite") -> None:
    """Write a snapshot table partitioned by ``server_id`` and capture date."""
    write_partitioned(with_capture_date(df, time_col), path, ["server_id", CAPTURE_DATE], mode)


def read_written(spark, path: str, schema) -> DataFrame:
    """Read a table written by these helpers with its known schema; empty if nothing was ever written."""
    from fleetlens.session import path_exists

    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
