"""Headerless delimited files: load by position into a typed table, and preview.

Fields map to the target's columns by position. Quotes are ordinary
characters, empty fields are NULL, spaces are kept, and LF or CRLF both end a
line. Any malformed line (too many or too few fields, a value that does not
convert, a header) fails the whole load before anything is appended.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_delimited(spark: SparkSession, path: str | list[str], schema: T.StructType, sep: str = ",",
                   line_sep: str | None = None) -> DataFrame:
    """Read headerless delimited text with an explicit positional schema, failing on malformed lines."""
    reader = (spark.read.schema(schema)
              .option("sep", sep).option("header", "false").option("quote", "")
              .option("escape", "\\").option("mode", "FAILFAST").option("enforceSchema", "true")
              .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
              .option("nullValue", "").option("emptyValue", ""))
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    return reader.csv(path)


def _force_parse(df: DataFrame) -> None:
    """Parse every field of every line (a count alone would prune the columns and skip conversion)."""
    df.write.format("noop").mode("overwrite").save()


def load_delimited(spark: SparkSession, path: str | list[str], schema: T.StructType | None = None,
                   sep: str = ",", line_sep: str | None = None, into: str | None = None) -> DataFrame:
    """Load delimited files; with ``into``, validate all lines and then append them to that table.

    The target's schema is used when ``schema`` is not given. Returns the
    loaded rows (or, with ``into``, the table after the append).
    """
    if schema is None:
        if into is None:
            raise ValueError("give a schema or a target table")
        schema = spark.table(into).schema
    rows = read_delimited(spark, path, schema, sep, line_sep)
    if into is None:
        return rows
    _force_parse(rows)
    lines = spark.read.text(path, lineSep=line_sep)
    if len(schema) > 1 and not lines.where(F.col("value").isin("", "\r")).isEmpty():
        raise ValueError("a line without fields; nothing was loaded")    # the reader itself skips such lines
    rows.write.insertInto(into)
    return spark.table(into)


def preview(df: DataFrame, n: int = 1000, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """At most ``n`` rows with all columns, in ``order_by`` order when given (a top-n, not a full sort)."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)
