WITH w AS (SELECT DISTINCT * FROM wait_stats
           WHERE wait_type NOT IN ('SLEEP_TASK', 'BROKER_TASK_STOP', 'SQLTRACE_BUFFER_FLUSH', 'CLR_AUTO_EVENT',
                                   'CLR_MANUAL_EVENT', 'LAZYWRITER_SLEEP')),
g AS (SELECT server_id, captured_at, wait_type AS type, CAST(sum(wait_time_ms // 1000) AS BIGINT) AS wait_times,
             sum(wait_time_ms) AS raw FROM w GROUP BY ALL)
SELECT server_id, captured_at, type, wait_times,
       CAST(row_number() OVER (PARTITION BY server_id, captured_at ORDER BY raw DESC, type) AS INT) AS rank
FROM g
