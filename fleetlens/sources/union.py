"""The same projection and filter over many same-shaped tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def union_sources(spark: SparkSession, sources: Sequence[str | DataFrame | tuple[str, DataFrame]],
                  columns: Sequence[str | Column], where: Column | str | None = None,
                  source_col: str | None = None) -> DataFrame:
    """Run one projection and filter over every source and return all rows (duplicates kept).

    A source is a table name, a DataFrame, or a ``(label, DataFrame)`` pair.
    The filter is applied per branch so it reaches each scan. With
    ``source_col`` each row is tagged with its source's label. Branches are
    combined as a balanced tree so plans stay shallow for many sources.
    """
    if not sources:
        raise ValueError("union_sources needs at least one source")
    branches = []
    for i, src in enumerate(sources):
        if isinstance(src, tuple):
            label, df = src
        elif isinstance(src, str):
            label, df = src, spark.table(src)
        else:
            label, df = str(i), src
        if where is not None:
            df = df.where(where)
        cols = list(columns)
        if source_col:
            cols = [F.lit(label).alias(source_col), *cols]
        branches.append(df.select(*cols))
    while len(branches) > 1:
        branches = [branches[i].unionByName(branches[i + 1]) if i + 1 < len(branches) else branches[i]
                    for i in range(0, len(branches), 2)]
    return branches[0]
