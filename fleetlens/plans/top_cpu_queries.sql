WITH qs AS (SELECT DISTINCT * FROM query_stats),
txt AS (
  SELECT server_id, handle, text FROM (
    SELECT server_id, handle, text, row_number() OVER (
      PARTITION BY server_id, handle ORDER BY (text IS NULL), captured_at DESC, text) AS rn
    FROM sql_text) WHERE rn = 1),
pl AS (
  SELECT server_id, plan_handle, query_plan FROM (
    SELECT server_id, plan_handle, query_plan, row_number() OVER (
      PARTITION BY server_id, plan_handle ORDER BY (query_plan IS NULL), captured_at DESC, query_plan) AS rn
    FROM query_plans) WHERE rn = 1),
j AS (
  SELECT qs.*, txt.text AS sql_statement, pl.query_plan AS plan,
         row_number() OVER (PARTITION BY qs.server_id, qs.captured_at ORDER BY total_worker_time DESC,
                            qs.sql_handle, qs.plan_handle, statement_start_offset, statement_end_offset) AS rn
  FROM qs JOIN txt ON txt.server_id = qs.server_id AND txt.handle = qs.sql_handle
          JOIN pl ON pl.server_id = qs.server_id AND pl.plan_handle = qs.plan_handle)
SELECT server_id, captured_at, sql_handle, plan_handle, statement_start_offset, statement_end_offset,
       sql_statement, creation_time AS created, last_execution_time AS last_run, execution_count AS number_times_run,
       CASE WHEN execution_count <> 0 THEN total_worker_time // execution_count END AS ave_cpu_time,
       total_worker_time AS total_cpu_time, last_worker_time AS last_cpu, min_worker_time AS min_cpu,
       max_worker_time AS max_cpu, total_physical_reads + total_logical_reads AS total_read_io,
       max_physical_reads + max_logical_reads AS max_read_io,
       CASE WHEN execution_count <> 0 THEN (total_physical_reads + total_logical_reads) // execution_count END AS ave_read_io,
       max_elapsed_time AS max_duration, total_elapsed_time AS total_duration,
       CASE WHEN execution_count <> 0 THEN (total_elapsed_time // execution_count) // 1000000 END AS ave_duration,
       plan
FROM j WHERE rn <= 10
