WITH q AS (SELECT DISTINCT * FROM wait_stats
           WHERE wait_type NOT IN ('SLEEP_TASK', 'BROKER_TASK_STOP', 'SQLTRACE_BUFFER_FLUSH', 'CLR_AUTO_EVENT',
                                   'CLR_MANUAL_EVENT', 'LAZYWRITER_SLEEP')),
p AS (SELECT *, lag(captured_at) OVER w AS pt, lag(server_start_time) OVER w AS ps, lag(wait_time_ms) OVER w AS pw
      FROM q WINDOW w AS (PARTITION BY server_id, wait_type ORDER BY captured_at)),
d AS (SELECT server_id, wait_type,
             CASE WHEN server_start_time = ps AND wait_time_ms >= pw THEN wait_time_ms - pw ELSE wait_time_ms END AS wait_ms
      FROM p WHERE pt IS NOT NULL),
g AS (SELECT wait_type, CAST(sum(wait_ms) AS BIGINT) AS wait_ms, count(DISTINCT server_id) AS servers FROM d GROUP BY ALL)
SELECT wait_type, wait_ms, wait_ms // 1000 AS wait_sec, servers,
       CASE WHEN (SELECT sum(wait_ms) FROM g) <> 0 THEN wait_ms / (SELECT sum(wait_ms) FROM g) END AS share
FROM g
