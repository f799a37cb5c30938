WITH q AS (SELECT DISTINCT * FROM query_stats),
p AS (SELECT *, lag(captured_at) OVER w AS pt, lag(creation_time) OVER w AS pc, lag(execution_count) OVER w AS pe,
             lag(total_worker_time) OVER w AS pw
      FROM q WINDOW w AS (PARTITION BY server_id, sql_handle, plan_handle, statement_start_offset,
                                       statement_end_offset ORDER BY captured_at)),
d AS (SELECT server_id, sql_handle, plan_handle, statement_start_offset, statement_end_offset,
             captured_at AS interval_end,
             CASE WHEN ok THEN execution_count - pe ELSE execution_count END AS executions,
             CASE WHEN ok THEN total_worker_time - pw ELSE total_worker_time END AS worker_time
      FROM (SELECT *, (creation_time = pc AND execution_count >= pe) AS ok FROM p) WHERE pt IS NOT NULL),
m AS (SELECT server_id, max(interval_end) AS last FROM d GROUP BY ALL),
g AS (SELECT d.server_id, sql_handle, statement_start_offset,
             sum(worker_time) FILTER (WHERE interval_end >= last - INTERVAL 24 HOUR) AS rw,
             sum(executions) FILTER (WHERE interval_end >= last - INTERVAL 24 HOUR) AS re,
             sum(worker_time) FILTER (WHERE interval_end < last - INTERVAL 24 HOUR) AS bw,
             sum(executions) FILTER (WHERE interval_end < last - INTERVAL 24 HOUR) AS be
      FROM d JOIN m ON m.server_id = d.server_id GROUP BY ALL)
SELECT server_id, sql_handle, statement_start_offset, bw / be AS baseline_cpu_per_exec,
       rw / re AS recent_cpu_per_exec, (rw / re) / (bw / be) AS ratio
FROM g WHERE re > 0 AND be > 0 AND (rw / re) / (bw / be) >= 2
