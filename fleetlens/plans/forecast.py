"""Forecast of every server's CPU load, hour by hour, from its cumulative statement counters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.common import ntz_slot, seconds_between
from fleetlens.plans.workload import query_stats_deltas

HOURS = 168


def _hours(n: Column | int) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(n) if isinstance(n, int) else n)


def hourly_load(query_stats: DataFrame) -> DataFrame:
    """``server_id, hour, load`` for every full hour between a server's first and last capture.

    The CPU time of an interval counts as spent evenly over it, so hours without a capture get their share.
    """
    spans = query_stats_deltas(query_stats).groupBy("server_id", "interval_start", "interval_end").agg(
        F.sum("worker_time").alias("amount"))
    known = spans.groupBy("server_id").agg(F.min("interval_start").alias("since"), F.max("interval_end").alias("until"))
    pieces = spans.select("*", F.explode(F.sequence(
        ntz_slot("interval_start", 60), ntz_slot("interval_end", 60), F.expr("INTERVAL '1' HOUR"))).alias("hour"))
    held = seconds_between(F.greatest("hour", "interval_start"), F.least(F.col("hour") + _hours(1), "interval_end"))
    share = F.try_divide(held, seconds_between("interval_start", "interval_end"))
    return pieces.groupBy("server_id", "hour").agg(F.sum(F.col("amount") * share).alias("load")).join(
        known, "server_id").where("hour >= since").where(F.col("hour") + _hours(1) <= F.col("until")).select(
        "server_id", "hour", "load")


def forecast_cpu_load(query_stats: DataFrame) -> DataFrame:
    """``expected`` load in microseconds for each of the 168 full hours after a server's last interval, with 80% bounds.

    The forecast is the mean load at that hour of the day over the server's whole history, or its overall rate where no
    full hour is known. The bounds are the 10th and 90th percentile of how far past hours were from the mean of the other
    days at the same hour, as a ratio. Where no hour has another day to compare with, they are 0 and twice the forecast.
    """
    deltas = query_stats_deltas(query_stats)
    servers = deltas.groupBy("server_id").agg(
        F.max("interval_end").alias("until"), F.min("interval_start").alias("since"), F.sum("worker_time").alias("total"))
    past = hourly_load(query_stats).withColumn("of_day", F.hour("hour"))
    same = Window.partitionBy("server_id", "of_day")
    others = (F.sum("load").over(same) - F.col("load")) / F.nullif(F.count("*").over(same) - 1, F.lit(0))
    ratios = past.select("server_id", F.try_divide("load", others).alias("ratio")).where("ratio IS NOT NULL").groupBy(
        "server_id").agg(F.percentile("ratio", F.array(F.lit(0.1), F.lit(0.9))).alias("spread"))
    profile = past.groupBy("server_id", "of_day").agg(F.avg("load").alias("usual"))

    first = F.when(ntz_slot("until", 60) == F.col("until"), F.col("until")).otherwise(ntz_slot("until", 60) + _hours(1))
    coming = servers.select("server_id", F.try_divide(F.col("total") * 3600, seconds_between("since", "until")).alias("rate"),
                            first.alias("first"), F.explode(F.sequence(F.lit(0), F.lit(HOURS - 1))).alias("n")).select(
        "server_id", "rate", (F.col("first") + _hours(F.col("n"))).alias("hour")).withColumn("of_day", F.hour("hour"))
    expected = F.coalesce("usual", "rate", F.lit(0.0))
    return coming.join(profile, ["server_id", "of_day"], "left").join(ratios, "server_id", "left").select(
        "server_id", "hour", expected.alias("expected"),
        (expected * F.least(F.coalesce(F.col("spread")[0], F.lit(0.0)), F.lit(1.0))).alias("low"),
        (expected * F.greatest(F.coalesce(F.col("spread")[1], F.lit(2.0)), F.lit(1.0))).alias("high"))
