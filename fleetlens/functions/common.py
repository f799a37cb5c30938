"""Column expressions and small DataFrame helpers used across reports."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Names of the transaction isolation level codes 0-5; any other code or NULL is UNKNOWN.
ISOLATION_LEVELS = {
    0: "Unspecified",
    1: "READ UNCOMMITTED",
    2: "READ COMMITTED",
    3: "REPEATABLE",
    4: "SERIALIZABLE",
    5: "SNAPSHOT",
}
UNKNOWN_ISOLATION = "UNKNOWN"

# Wait types that only mean a worker was idle; they are left out of wait reports.
IDLE_WAITS = (
    "SLEEP_TASK",
    "BROKER_TASK_STOP",
    "SQLTRACE_BUFFER_FLUSH",
    "CLR_AUTO_EVENT",
    "CLR_MANUAL_EVENT",
    "LAZYWRITER_SLEEP",
)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(a: str | Column, b: str | Column) -> Column:
    """Integer division truncating toward zero; NULL when the divisor is 0 or NULL."""
    return F.call_function("div", col(a), F.nullif(col(b), F.lit(0)))


def isolation_label(code: str | Column) -> Column:
    """Name of a transaction isolation level code."""
    expr = None
    for value, label in ISOLATION_LEVELS.items():
        expr = (F.when(col(code) == value, F.lit(label)) if expr is None
                else expr.when(col(code) == value, F.lit(label)))
    return expr.otherwise(F.lit(UNKNOWN_ISOLATION))


def not_idle_wait(wait_type: str | Column, exclude: Sequence[str] = IDLE_WAITS) -> Column:
    """True for a non-NULL wait type that is not in ``exclude`` (the idle types by default)."""
    return col(wait_type).isNotNull() & ~col(wait_type).isin(*exclude)


def once(df: DataFrame, columns: Sequence[str | Column] | None = None,
         joined_on: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows of a projection, dropping repeated deliveries.

    The projection should keep the table's identifying columns; repeated
    deliveries are exact copies, so de-duplicating the projection equals
    de-duplicating whole rows while shuffling only the needed columns.
    Rows dealt by ``joined_on``, the keys of the join that follows, are
    shuffled once for both steps.
    """
    if columns is not None:
        df = df.select(*columns)
    if joined_on is not None:
        df = df.repartition(*joined_on)
    return df.dropDuplicates()


def top_k(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], k: int,
          rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows of each group in the given order.

    ``row_number`` under a ``<= k`` filter lets Spark insert a per-task group
    limit before the shuffle, so only k rows per group and task move.
    """
    rn = rank_col or "__rn"
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    out = df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) <= k)
    return out if rank_col else out.drop(rn)


def top_k_distinct(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` distinct rows of each group, for inputs that may hold repeated deliveries.

    The order must end with the group's identifying columns, so copies of a row
    tie and distinct rows never do. ``dense_rank`` then gives copies one rank;
    Spark applies the ``<= k`` limit inside each task before the shuffle, and
    only the surviving rows are de-duplicated, instead of every input row.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn("__dr", F.dense_rank().over(w)).where(F.col("__dr") <= k).drop("__dr").dropDuplicates()


EPOCH = dt.datetime(1970, 1, 1)


def ntz_literal(value: dt.datetime) -> Column:
    """A timestamp-without-zone literal holding exactly ``value``'s wall-clock time."""
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def newest_first(ts: str | Column) -> Column:
    """A sort key that orders timestamps without zone from newest to oldest.

    ``epoch - ts`` is an exact day-time interval, so the order never depends
    on the session time zone (no daylight-saving gaps or overlaps).
    """
    return ntz_literal(EPOCH) - col(ts)


def latest_text(lookup: DataFrame, key: str, value: str, scope: Sequence[str] = ("server_id",),
                wanted: DataFrame | None = None, out_key: str | None = None,
                out_value: str | None = None) -> DataFrame:
    """One row per ``scope + key``: the non-NULL value of its latest capture.

    Ties on ``captured_at`` go to the smallest value; a key whose captures are
    all NULL keeps a row with a NULL value. When ``wanted`` (a DataFrame with
    ``scope + key`` columns) is given, the lookup is first restricted to those
    keys, so only the texts that will be shown are aggregated and shuffled.
    """
    scope = list(scope)
    src = lookup.select(*scope, key, "captured_at", value)
    if wanted is not None:
        src = src.join(wanted.select(*scope, key).distinct(), [*scope, key], "left_semi")
    best = F.min(F.when(F.col(value).isNotNull(), F.struct(newest_first("captured_at").alias("t"),
                                                           F.col(value).alias("v"))))
    out = src.groupBy(*scope, key).agg(best.alias("__best"))
    return out.select(*scope, F.col(key).alias(out_key or key),
                      F.col("__best.v").alias(out_value or value))


def handle_keys(lookup: DataFrame, key: str, scope: Sequence[str] = ("server_id",),
                out_key: str | None = None) -> DataFrame:
    """Distinct ``scope + key`` pairs of a lookup table (its keys, without the long values)."""
    return lookup.select(*scope, F.col(key).alias(out_key or key)).distinct()


def ntz_slot(ts: str | Column, minutes: int) -> Column:
    """Start of the fixed-length slot (aligned to midnight) holding a timestamp without zone.

    Built from the timestamp's own date and wall-clock hour and minute, so the
    result never depends on the session time zone.
    """
    c = col(ts)
    day = F.to_date(c).cast("timestamp_ntz")
    if minutes == 1440:
        return day
    minute_of_day = F.hour(c) * 60 + F.minute(c)
    start = (F.floor(minute_of_day / minutes) * minutes).cast("int")
    return day + F.make_dt_interval(F.lit(0), F.lit(0), start, F.lit(0))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Seconds from one timestamp without zone to a later one, whatever the session time zone."""
    gap = col(end) - col(start)
    parts = [F.extract(F.lit(unit), gap).cast("double") * seconds
             for unit, seconds in (("DAY", 86400), ("HOUR", 3600), ("MINUTE", 60), ("SECOND", 1))]
    return parts[0] + parts[1] + parts[2] + parts[3]
