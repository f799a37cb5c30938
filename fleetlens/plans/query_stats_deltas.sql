WITH q AS (SELECT DISTINCT * FROM query_stats),
p AS (SELECT *, lag(captured_at) OVER w AS pt, lag(creation_time) OVER w AS pc, lag(execution_count) OVER w AS pe,
             lag(total_worker_time) OVER w AS pw, lag(total_logical_reads) OVER w AS pl,
             lag(total_physical_reads) OVER w AS pp, lag(total_elapsed_time) OVER w AS pel
      FROM q WINDOW w AS (PARTITION BY server_id, sql_handle, plan_handle, statement_start_offset,
                                       statement_end_offset ORDER BY captured_at))
SELECT server_id, sql_handle, plan_handle, statement_start_offset, statement_end_offset, pt AS interval_start,
       captured_at AS interval_end,
       CASE WHEN ok THEN execution_count - pe ELSE execution_count END AS executions,
       CASE WHEN ok THEN total_worker_time - pw ELSE total_worker_time END AS worker_time,
       CASE WHEN ok THEN total_logical_reads - pl ELSE total_logical_reads END AS logical_reads,
       CASE WHEN ok THEN total_physical_reads - pp ELSE total_physical_reads END AS physical_reads,
       CASE WHEN ok THEN total_elapsed_time - pel ELSE total_elapsed_time END AS elapsed_time
FROM (SELECT *, (creation_time = pc AND execution_count >= pe) AS ok FROM p) WHERE pt IS NOT NULL
