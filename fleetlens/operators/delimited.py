"""Delimited strings to rows and rows to delimited strings.

Splitting is one ``Generate`` (``posexplode`` of ``split``) per row, with the
delimiter quoted so it is taken literally. Joining collects each group's
values with their sort keys, sorts the small per-group array and joins it;
partial aggregation builds per-task arrays before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def literal_pattern(delimiter: str) -> str:
    """A Java regular expression matching ``delimiter`` literally."""
    return "\\Q" + delimiter.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def split_tokens(text: str | Column, delimiter: str = ",") -> Column:
    """Array of space-trimmed tokens, or NULL for NULL, empty or all-space text.

    n delimiters give n + 1 tokens, including empty and trailing ones. Only
    U+0020 spaces are trimmed; tabs and other characters stay.
    """
    c = F.col(text) if isinstance(text, str) else text
    blank = c.isNull() | (F.btrim(c, F.lit(" ")) == "")
    tokens = F.transform(F.split(c, literal_pattern(delimiter), -1), lambda t: F.btrim(t, F.lit(" ")))
    return F.when(~blank, tokens)


def split_to_rows(df: DataFrame, col: str, delimiter: str = ",", keep: Sequence[str] | None = None,
                  pos_col: str = "pos", value_col: str = "value") -> DataFrame:
    """One row per token of ``col``: the kept columns, 1-based ``pos`` and the trimmed ``value``."""
    keep = [c for c in df.columns if c != col] if keep is None else list(keep)
    exploded = df.select(*keep, F.posexplode(split_tokens(col, delimiter)).alias("__pos", value_col))
    return exploded.select(*keep, (F.col("__pos") + 1).cast("bigint").alias(pos_col), value_col)


def join_to_string(df: DataFrame, col: str, by: Sequence[str] = (), order_by: Sequence[str] = (),
                   delimiter: str = ",", skip_nulls: bool = False, out_col: str = "joined") -> DataFrame:
    """One delimited string per group (or for the whole table when ``by`` is empty).

    Values are ordered by ``order_by`` and then by the value itself, NULL sort
    keys last. A NULL value makes the result NULL unless ``skip_nulls``; no
    rows give ''.
    """
    keys = []
    for i, c in enumerate([*order_by, col]):
        keys += [F.col(c).isNull().alias(f"__n{i}"), F.col(c).alias(f"__o{i}")]
    item = F.struct(*keys, F.col(col).alias("__v"))
    agg = df.groupBy(*by).agg(F.array_sort(F.collect_list(item)).alias("__items"),
                              F.count(F.lit(1)).alias("__rows"), F.count(col).alias("__vals"))
    joined = F.array_join(F.transform("__items", lambda x: x["__v"]), delimiter)
    if not skip_nulls:
        joined = F.when(F.col("__vals") == F.col("__rows"), joined)
    return agg.select(*by, joined.alias(out_col))
