WITH q AS (SELECT DISTINCT * FROM query_stats),
p AS (SELECT *, lead(captured_at) OVER w AS next_at, lag(captured_at) OVER w AS last_at,
             creation_time <> lag(creation_time) OVER w OR execution_count < lag(execution_count) OVER w AS restarted,
             creation_time <> lead(creation_time) OVER w OR execution_count > lead(execution_count) OVER w AS restarts_next,
             max(captured_at) OVER (PARTITION BY server_id) AS newest
      FROM q WINDOW w AS (PARTITION BY server_id, sql_handle, plan_handle, statement_start_offset, statement_end_offset
                          ORDER BY captured_at))
SELECT server_id, sql_handle, plan_handle, statement_start_offset, statement_end_offset, captured_at, creation_time,
       execution_count, total_worker_time, total_elapsed_time
FROM p
WHERE last_at IS NULL OR next_at IS NULL OR next_at::DATE > captured_at::DATE OR restarted OR restarts_next
   OR captured_at >= newest - INTERVAL 72 HOURS
