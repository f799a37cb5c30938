"""Dataset comparison and key validation.

Set differences compare whole rows by position with NULL equal to NULL, the
way ``EXCEPT`` does. ``two_way_diff`` finds both directions with a single
aggregation: each side is tagged, rows are grouped on all columns (partial
aggregation collapses repeats before the shuffle), and groups seen on one
side only are kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEFT_ONLY = "left_only"
RIGHT_ONLY = "right_only"


def _align(left: DataFrame, right: DataFrame, collation: str | None) -> tuple[DataFrame, DataFrame]:
    if len(left.columns) != len(right.columns):
        raise ValueError("both datasets need the same number of columns")
    right = right.toDF(*left.columns)
    if collation:
        def collate(df: DataFrame) -> DataFrame:
            cols = [F.collate(F.col(f.name), collation).alias(f.name) if f.dataType.simpleString() == "string"
                    else F.col(f.name) for f in df.schema.fields]
            return df.select(cols)
        left, right = collate(left), collate(right)
    return left, right


def difference(left: DataFrame, right: DataFrame, collation: str | None = None) -> DataFrame:
    """Distinct rows of ``left`` that equal no row of ``right`` (columns by position).

    ``collation`` (for example ``UTF8_LCASE_RTRIM``) loosens string equality.
    """
    left, right = _align(left, right, collation)
    return left.subtract(right)


def two_way_diff(left: DataFrame, right: DataFrame, collation: str | None = None,
                 side_col: str = "side", left_label: str = LEFT_ONLY,
                 right_label: str = RIGHT_ONLY) -> DataFrame:
    """Every distinct row found in exactly one dataset, tagged with the side that has it."""
    left, right = _align(left, right, collation)
    cols = left.columns
    tagged = (left.withColumn("__in_left", F.lit(True)).withColumn("__in_right", F.lit(False))
              .unionByName(right.withColumn("__in_left", F.lit(False)).withColumn("__in_right", F.lit(True))))
    grouped = tagged.groupBy(*cols).agg(F.max("__in_left").alias("__l"), F.max("__in_right").alias("__r"))
    return (grouped.where(F.col("__l") != F.col("__r"))
            .select(*cols, F.when(F.col("__l"), F.lit(left_label)).otherwise(F.lit(right_label)).alias(side_col)))


def diff_summary(left: DataFrame, right: DataFrame, collation: str | None = None) -> DataFrame:
    """One row: distinct rows only in left / only in right, and whether each side is contained in the other."""
    diff = two_way_diff(left, right, collation)
    counts = diff.agg(F.count_if(F.col("side") == LEFT_ONLY).alias("left_only"),
                      F.count_if(F.col("side") == RIGHT_ONLY).alias("right_only"))
    return counts.select("left_only", "right_only",
                         (F.col("left_only") == 0).alias("left_in_right"),
                         (F.col("right_only") == 0).alias("right_in_left"))


def key_violations(df: DataFrame, keys: Sequence[str], count_col: str = "n_rows") -> DataFrame:
    """Key values that occur in two or more rows or hold a NULL, with their row counts.

    Replaces a primary-key constraint. NULLs group together as one value.
    """
    keys = list(keys)
    any_null: Column = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
            .where((F.col(count_col) > 1) | any_null))
