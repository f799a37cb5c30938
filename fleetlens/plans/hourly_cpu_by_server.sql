WITH q AS (SELECT DISTINCT * FROM query_stats),
p AS (SELECT *, lag(captured_at) OVER w AS pt, lag(creation_time) OVER w AS pc, lag(execution_count) OVER w AS pe,
             lag(total_worker_time) OVER w AS pw
      FROM q WINDOW w AS (PARTITION BY server_id, sql_handle, plan_handle, statement_start_offset,
                                       statement_end_offset ORDER BY captured_at)),
d AS (SELECT server_id, sql_handle, plan_handle, statement_start_offset, statement_end_offset,
             captured_at AS interval_end,
             CASE WHEN ok THEN execution_count - pe ELSE execution_count END AS executions,
             CASE WHEN ok THEN total_worker_time - pw ELSE total_worker_time END AS worker_time
      FROM (SELECT *, (creation_time = pc AND execution_count >= pe) AS ok FROM p) WHERE pt IS NOT NULL)
SELECT server_id, date_trunc('hour', interval_end) AS hour, CAST(sum(worker_time) AS BIGINT) AS worker_time,
       CAST(sum(executions) AS BIGINT) AS executions, count(DISTINCT (sql_handle, statement_start_offset)) AS statements
FROM d GROUP BY ALL
