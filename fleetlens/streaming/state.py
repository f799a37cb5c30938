"""Parquet state tables used by the streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from fleetlens.session import path_exists
from fleetlens.sources.sinks import write_partitioned
from fleetlens.sources.tables import SCHEMAS


def read_stream(spark: SparkSession, source: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of delivered Parquet files of one telemetry table, with its declared schema.

    ``source`` is a folder (or glob) that receives the delivered files.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def read_state(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows of a state table, or None before its first row: writing no rows leaves a folder without files."""
    if not path_exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise


def append_new(spark: SparkSession, rows: DataFrame, path: str, keys: Sequence[str],
               partition_by: Sequence[str]) -> None:
    """Append the rows whose ``keys`` are not yet in the state table.

    Only partitions present in ``rows`` are read, through a semi-join on the
    partition columns that Spark turns into partition pruning.
    """
    rows = rows.dropDuplicates(list(keys))
    existing = read_state(spark, path)
    if existing is not None:
        touched = rows.select(*partition_by).distinct()
        present = existing.join(touched, list(partition_by), "left_semi").select(*keys)
        rows = rows.join(present, list(keys), "left_anti")
    write_partitioned(rows, path, list(partition_by), mode="append")


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace exactly the partitions present in ``df``."""
    write_partitioned(df, path, list(partition_by), mode="overwrite")
