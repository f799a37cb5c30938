"""Approximate aggregates and reproducible sampling.

Distinct counts use HyperLogLog++ and quantiles Spark's percentile sketch;
both merge partial sketches across tasks, so their cost does not grow with
group size. Heavy hitters are counted exactly with a partially aggregated
group-by (its state is one counter per distinct item), which trivially meets
any error bound. Sampling hashes each row's values with a fixed seed, so the
decision is the same on every run and for every copy of a row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_BUCKETS = 1_000_000


def approx_distinct(df: DataFrame, by: Sequence[str | Column], col: str, rsd: float = 0.01,
                    out_col: str = "estimate") -> DataFrame:
    """Estimated number of distinct non-NULL values of ``col`` per group (relative std. error ``rsd``)."""
    return df.groupBy(*by).agg(F.approx_count_distinct(col, rsd).alias(out_col))


def approx_quantiles(df: DataFrame, by: Sequence[str], col: str, quantiles: Sequence[float],
                     names: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Group sizes and approximate quantiles (each an actual value of the group; rank error ~ n / accuracy)."""
    q = F.percentile_approx(col, list(quantiles), accuracy)
    agg = df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
    return agg.select(*by, "n", *[F.col("__q")[i].alias(name) for i, name in enumerate(names)])


def top_items(df: DataFrame, col: str, k: int = 10, count_col: str = "est_count") -> DataFrame:
    """The ``k`` most frequent non-NULL values of ``col`` with counts and 1-based rank (ties by value)."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_col))
    top = counts.orderBy(F.col(count_col).desc(), F.col(col)).limit(k)
    # At most k rows remain, so ranking them in one window is a single small task.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.col(count_col).desc(), F.col(col))).cast("int"))


def hash_sample(df: DataFrame, fraction: float, seed: int = 42, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows kept independently with probability ``fraction``, decided by a seeded hash of their values."""
    cols = list(columns or df.columns)
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]), F.lit(SAMPLE_BUCKETS))
    return df.where(bucket < F.lit(int(round(fraction * SAMPLE_BUCKETS))))
