WITH q AS (SELECT DISTINCT * FROM wait_stats
           WHERE wait_type NOT IN ('SLEEP_TASK', 'BROKER_TASK_STOP', 'SQLTRACE_BUFFER_FLUSH', 'CLR_AUTO_EVENT',
                                   'CLR_MANUAL_EVENT', 'LAZYWRITER_SLEEP')),
p AS (SELECT *, lag(captured_at) OVER w AS pt, lag(server_start_time) OVER w AS ps, lag(wait_time_ms) OVER w AS pw
      FROM q WINDOW w AS (PARTITION BY server_id, wait_type ORDER BY captured_at)),
d AS (SELECT server_id, wait_type,
             CASE WHEN server_start_time = ps AND wait_time_ms >= pw THEN wait_time_ms - pw ELSE wait_time_ms END AS wait_ms
      FROM p WHERE pt IS NOT NULL),
w AS (SELECT server_id, wait_type, CAST(sum(wait_ms) AS BIGINT) // 1000 AS v FROM d GROUP BY ALL HAVING CAST(sum(wait_ms) AS BIGINT) // 1000 > 0),
s AS (SELECT a.server_id AS server_a, b.server_id AS server_b, CAST(sum(a.v * b.v) AS BIGINT) AS dot
      FROM w a JOIN w b ON a.wait_type = b.wait_type AND a.server_id <= b.server_id GROUP BY ALL),
n AS (SELECT server_id, CAST(sum(v * v) AS BIGINT) AS nn FROM w GROUP BY ALL)
SELECT s.server_a, s.server_b, s.dot, s.dot / sqrt(CAST(na.nn AS DOUBLE) * nb.nn) AS cosine
FROM s JOIN n na ON na.server_id = s.server_a JOIN n nb ON nb.server_id = s.server_b
