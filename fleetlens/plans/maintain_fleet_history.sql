WITH w AS (SELECT DISTINCT server_id, wait_type, captured_at, server_start_time, wait_time_ms FROM wait_stats
  WHERE wait_type NOT IN ('SLEEP_TASK', 'BROKER_TASK_STOP', 'SQLTRACE_BUFFER_FLUSH', 'CLR_AUTO_EVENT', 'CLR_MANUAL_EVENT',
    'LAZYWRITER_SLEEP')),
wd AS (SELECT *, CASE WHEN server_start_time = lag(server_start_time) OVER p AND wait_time_ms >= lag(wait_time_ms) OVER p
    THEN wait_time_ms - lag(wait_time_ms) OVER p ELSE wait_time_ms END AS n, lag(captured_at) OVER p AS since
  FROM w WINDOW p AS (PARTITION BY server_id, wait_type ORDER BY captured_at)),
q AS (SELECT DISTINCT server_id, sql_handle, plan_handle, statement_start_offset, statement_end_offset, captured_at, creation_time,
    execution_count, total_worker_time FROM query_stats),
qd AS (SELECT *, CASE WHEN creation_time = lag(creation_time) OVER p AND execution_count >= lag(execution_count) OVER p
    THEN total_worker_time - lag(total_worker_time) OVER p ELSE total_worker_time END AS n, lag(captured_at) OVER p AS since
  FROM q WINDOW p AS (PARTITION BY server_id, sql_handle, plan_handle, statement_start_offset, statement_end_offset
    ORDER BY captured_at)),
rows AS (
  SELECT server_id, captured_at, 1 AS requests, CASE WHEN blocking_session_id > 0 THEN 1 ELSE 0 END AS blocked, 0 AS wait_ms,
    0 AS worker_time FROM (SELECT DISTINCT * FROM requests)
  UNION ALL SELECT server_id, captured_at, 0, 0, 0, 0 FROM wait_stats
  UNION ALL SELECT server_id, captured_at, 0, 0, 0, 0 FROM query_stats
  UNION ALL SELECT server_id, captured_at, 0, 0, n, 0 FROM wd WHERE since IS NOT NULL
  UNION ALL SELECT server_id, captured_at, 0, 0, 0, n FROM qd WHERE since IS NOT NULL)
SELECT server_id, CAST(captured_at AS DATE) AS day, CAST(sum(requests) AS BIGINT) AS requests, CAST(sum(blocked) AS BIGINT) AS blocked,
  CAST(sum(wait_ms) AS BIGINT) AS wait_ms, CAST(sum(worker_time) AS BIGINT) AS worker_time
FROM rows GROUP BY ALL
