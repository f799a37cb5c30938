"""Fleet-wide profiles: approximate counts, samples, wait-profile similarity and workload clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.common import int_div, not_idle_wait, ntz_slot, once
from fleetlens.operators.matrix import sparse_matmul
from fleetlens.operators.sketches import approx_distinct, approx_quantiles, hash_sample, top_items
from fleetlens.plans.workload import query_stats_deltas, wait_stats_deltas


def approx_distinct_connections(connections: DataFrame) -> DataFrame:
    """Estimated distinct connection ids per server and capture day."""
    return approx_distinct(connections, ["server_id", F.to_date("captured_at").alias("day")], "connection_id",
                           out_col="connections_est")


def approx_wait_time_quantiles(requests: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of request wait time per server and wait type."""
    req = once(requests.where(F.col("wait_type").isNotNull()),
               ["server_id", "captured_at", "session_id", "request_id", "wait_type", "wait_time"])
    return approx_quantiles(req, ["server_id", "wait_type"], "wait_time", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


def approx_top_statements(requests: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` statement handles seen most often among executing requests, with counts and rank."""
    return top_items(requests, "sql_handle", k).select("sql_handle", "est_count", "rank")


def sample_requests(requests: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible sample of distinct request rows (about ``fraction`` of each server's rows)."""
    return hash_sample(requests, fraction, seed).dropDuplicates()


def wait_profile(wait_stats: DataFrame) -> DataFrame:
    """Sparse server-by-wait-type matrix: whole seconds of non-idle wait over the period, positive only."""
    deltas = wait_stats_deltas(wait_stats.where(not_idle_wait("wait_type")))
    return (deltas.groupBy("server_id", "wait_type").agg(int_div(F.sum("wait_ms"), F.lit(1000)).alias("value"))
            .where(F.col("value") > 0))


def server_wait_similarity(wait_stats: DataFrame) -> DataFrame:
    """Dot products and cosine similarity of servers' wait profiles (W times W transposed)."""
    w = wait_profile(wait_stats)
    a = w.select(F.col("server_id").alias("row_id"), F.col("wait_type").alias("col_id"), "value")
    b = w.select(F.col("wait_type").alias("row_id"), F.col("server_id").alias("col_id"), "value")
    prod = sparse_matmul(a, b, validate=False).where(F.col("row_id") <= F.col("col_id"))
    norms = (prod.where(F.col("row_id") == F.col("col_id"))
             .select(F.col("row_id").alias("s"), F.col("value").alias("nn")))
    return (prod.join(norms.withColumnRenamed("s", "row_id").withColumnRenamed("nn", "na"), "row_id")
            .join(norms.withColumnRenamed("s", "col_id").withColumnRenamed("nn", "nb"), "col_id")
            .select(F.col("row_id").alias("server_a"), F.col("col_id").alias("server_b"), F.col("value").alias("dot"),
                    (F.col("value") / F.sqrt(F.col("na").cast("double") * F.col("nb"))).alias("cosine")))


def server_features(wait_stats: DataFrame, query_stats: DataFrame) -> DataFrame:
    """Per server: share of non-idle wait time per wait type (one column each) and CPU load per hour.

    The wait profile is checkpointed, as finding the wait types and using them takes three passes over it.
    """
    w = wait_profile(wait_stats).checkpoint()
    totals = w.groupBy("server_id").agg(F.sum("value").alias("__t"))
    shares = (w.join(totals, "server_id").select("server_id", "wait_type", (F.col("value") / F.col("__t")).alias("s"))
              .groupBy("server_id").pivot("wait_type").agg(F.first("s")))
    cpu = (query_stats_deltas(query_stats)
           .groupBy("server_id")
           .agg(F.sum("worker_time").alias("__cpu"), F.sum("executions").alias("__exe"),
                F.count_distinct(ntz_slot("interval_end", 60)).alias("__hours"))
           .select("server_id", F.log1p(F.col("__cpu") / F.col("__hours")).alias("cpu_per_hour"),
                   F.log1p(F.col("__exe") / F.col("__hours")).alias("executions_per_hour")))
    return shares.join(cpu, "server_id", "full").fillna(0.0)


def server_workload_clusters(wait_stats: DataFrame, query_stats: DataFrame, k: int = 4, seed: int = 7,
                             outlier_sigmas: float = 2.0) -> DataFrame:
    """Servers grouped into at most ``k`` workload profiles by k-means on standardised features.

    ``distance`` is a server's distance to its profile's centre; ``outlier`` marks
    servers farther than ``outlier_sigmas`` standard deviations above their
    profile's mean distance.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    # One row per server, read again by every step of the learning: the histories behind it are shuffled only once.
    feats = server_features(wait_stats, query_stats).checkpoint()
    cols = [c for c in feats.columns if c != "server_id"]
    vec = VectorAssembler(inputCols=cols, outputCol="raw").transform(feats)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(vec).transform(vec)
    n = scaled.count()
    if n < 2:
        clustered = scaled.withColumn("cluster", F.lit(0)).withColumn("distance", F.lit(0.0))
    else:
        model = KMeans(k=min(k, n), seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
        centers = model.clusterCenters()
        spark = feats.sparkSession
        centre_df = spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(centers)],
                                          "cluster int, centre array<double>")
        clustered = (model.transform(scaled).join(F.broadcast(centre_df), "cluster")
                     .withColumn("distance", F.sqrt(F.aggregate(
                         F.zip_with(vector_to_array("features"), "centre", lambda a, b: (a - b) * (a - b)),
                         F.lit(0.0), lambda acc, x: acc + x))))
    stats = clustered.groupBy("cluster").agg(F.avg("distance").alias("__m"), F.stddev_pop("distance").alias("__s"))
    return (clustered.join(F.broadcast(stats), "cluster")
            .select("server_id", F.col("cluster").cast("int"), "distance",
                    (F.col("distance") > F.col("__m") + outlier_sigmas * F.col("__s")).alias("outlier"),
                    "cpu_per_hour", "executions_per_hour"))
