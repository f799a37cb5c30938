"""Cumulative counters to per-interval amounts.

Monitoring views report counters accumulated since some origin (a server
start, a plan compilation). For each entity the captures are ordered by time
and every capture after the first yields the difference to the previous one;
when the origin changed or a counter fell, the counter restarted and the
amount is the current value itself. A window partitioned by the entity keeps
all of one entity's captures in one task, sorted; entities are many and each
holds one row per capture, so the partitions stay small and balanced.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def counter_deltas(df: DataFrame, entity: Sequence[str], counters: dict[str, str], origin: Sequence[str],
                   continues: Callable[[Callable[[str], Column], Callable[[str], Column]], Column],
                   time_col: str = "captured_at") -> DataFrame:
    """Per-interval amounts of cumulative counters.

    ``counters`` maps an output name to a counter column; ``origin`` lists the
    further columns the restart test reads. ``continues(cur, prev)`` builds the
    condition under which the counters carried on from the previous capture
    (``cur(c)`` and ``prev(c)`` give a column's current and previous values);
    otherwise the amounts restart at the current values. Returns ``entity,
    interval_start, interval_end`` and one column per counter.
    """
    entity = list(entity)
    w = Window.partitionBy(*entity).orderBy(time_col)
    used = sorted(set(counters.values()) | set(origin))
    with_prev = df.select(*entity, time_col, *used, F.lag(time_col).over(w).alias("__prev_t"),
                          *[F.lag(c).over(w).alias(f"__prev_{c}") for c in used])
    carried = continues(F.col, lambda c: F.col(f"__prev_{c}"))
    amounts = [F.when(carried, F.col(src) - F.col(f"__prev_{src}")).otherwise(F.col(src)).alias(name)
               for name, src in counters.items()]
    return (with_prev.where(F.col("__prev_t").isNotNull())
            .select(*entity, F.col("__prev_t").alias("interval_start"), F.col(time_col).alias("interval_end"),
                    *amounts))
