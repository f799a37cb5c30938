"""fleetlens: Spark-native analytics over database-fleet telemetry.

The package turns monitoring snapshots collected from many database servers
(requests, sessions, locks, cached statement statistics, waits, index usage,
missing-index suggestions) into reports, and offers general table recipes:
delimited-file loading, delimited string splitting and joining, multi-source
unions, two-way dataset differences, key validation and sparse matrix products.

Every operator takes and returns DataFrames and uses built-in Spark expressions,
so Catalyst plans the work and it scales with the cluster.
"""

__version__ = "0.1.0"
