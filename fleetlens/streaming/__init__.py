"""Incremental jobs over delivered snapshots with Structured Streaming.

Deliveries arrive out of capture order, days late, and sometimes twice. The
jobs keep their state as Parquet tables below a job folder on shared storage
and process each micro-batch with ``foreachBatch``: new rows are appended only
if absent (an anti-join against the affected partitions), and derived results
are recomputed for the affected partitions and written with dynamic partition
overwrite. Replaying a micro-batch after a failure therefore changes nothing,
and the stream's checkpoint makes a restart resume where it stopped. Unlike a
watermarked state store, nothing is dropped for lateness and state does not
have to fit in executor memory.
"""
