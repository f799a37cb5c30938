"""Sparse matrix product over ``(row_id, col_id, value)`` entries.

Entries are joined on the inner index and the products summed per output
cell. Spark shuffles both operands on the inner index (or broadcasts one when
its measured size is under the broadcast threshold), multiplies, partially
aggregates each task's products per cell, and shuffles only those partial
sums. A dense inner index is a skewed join key; adaptive execution splits it.
Integer values are widened to 64 bits before multiplying.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.operators.compare import key_violations
from fleetlens.session import work_dir


def _widen(col: str, df: DataFrame):
    kind = df.schema[col].dataType
    if isinstance(kind, (T.ByteType, T.ShortType, T.IntegerType)):
        return F.col(col).cast("bigint")
    return F.col(col)


def matrix_conformability(a: DataFrame, b: DataFrame, inner_dim: int | None = None) -> DataFrame:
    """One row ``a_cols, b_rows, conformable``.

    Dimensions are the largest stored indexes (NULL for an empty matrix). With
    ``inner_dim`` the test is that neither maximum exceeds it; without, the two
    maxima must be equal and non-NULL.
    """
    a_cols = a.agg(F.max(F.col("col_id").cast("bigint")).alias("a_cols"))
    b_rows = b.agg(F.max(F.col("row_id").cast("bigint")).alias("b_rows"))
    both = a_cols.crossJoin(b_rows)
    if inner_dim is None:
        ok = F.coalesce(F.col("a_cols") == F.col("b_rows"), F.lit(False))
    else:
        ok = (F.col("a_cols").isNotNull() & F.col("b_rows").isNotNull()
              & (F.col("a_cols") <= inner_dim) & (F.col("b_rows") <= inner_dim))
    return both.select("a_cols", "b_rows", ok.alias("conformable"))


def validate_matrices(a: DataFrame, b: DataFrame, inner_dim: int | None = None) -> None:
    """Raise ValueError unless the matrices conform and have unique, non-NULL coordinates.

    All three checks run as one job that returns a single row to the driver.
    """
    def bad_keys(m: DataFrame, name: str) -> DataFrame:
        return key_violations(m, ["row_id", "col_id"]).agg((F.count(F.lit(1)) > 0).alias(name))

    checks = (matrix_conformability(a, b, inner_dim)
              .crossJoin(bad_keys(a, "a_bad")).crossJoin(bad_keys(b, "b_bad")).first())
    if not checks["conformable"]:
        raise ValueError(f"matrices do not conform: A has {checks['a_cols']} columns, B has {checks['b_rows']} rows")
    for name in ("a", "b"):
        if checks[f"{name}_bad"]:
            raise ValueError(f"matrix {name.upper()} has repeated or NULL coordinates")


def _materialize(m: DataFrame, name: str) -> DataFrame:
    spark = m.sparkSession
    path = work_dir(spark, name)
    m.select("row_id", "col_id", "value").write.mode("error").parquet(path)
    return spark.read.parquet(path)


def sparse_matmul(a: DataFrame, b: DataFrame, inner_dim: int | None = None, validate: bool = True,
                  materialize: bool = False) -> DataFrame:
    """``C[i, j] = sum_k A[i, k] * B[k, j]`` as ``row_id, col_id, value``.

    A cell exists when at least one pair of entries meets on ``k``; a sum of 0
    is kept. ``validate`` runs the conformability and key checks first (one
    job returning one row); without it the product stays lazy. With
    ``materialize`` the operands are first written below the shared work
    folder, so operands that are costly to derive are computed once for both
    the checks and the product.
    """
    if materialize:
        a, b = _materialize(a, "matrix-a"), _materialize(b, "matrix-b")
    if validate:
        validate_matrices(a, b, inner_dim)
    left = a.select(F.col("row_id").alias("i"), F.col("col_id").alias("k"), _widen("value", a).alias("av"))
    right = b.select(F.col("row_id").alias("k"), F.col("col_id").alias("j"), _widen("value", b).alias("bv"))
    return (left.join(right, "k")
            .groupBy("i", "j").agg(F.sum(F.col("av") * F.col("bv")).alias("value"))
            .select(F.col("i").alias("row_id"), F.col("j").alias("col_id"), "value"))
