WITH q AS (SELECT DISTINCT * FROM wait_stats
           WHERE wait_type NOT IN ('SLEEP_TASK', 'BROKER_TASK_STOP', 'SQLTRACE_BUFFER_FLUSH', 'CLR_AUTO_EVENT',
                                   'CLR_MANUAL_EVENT', 'LAZYWRITER_SLEEP')),
p AS (SELECT *, lag(captured_at) OVER w AS pt, lag(server_start_time) OVER w AS ps,
             lag(waiting_tasks_count) OVER w AS ptc, lag(wait_time_ms) OVER w AS pw, lag(signal_wait_time_ms) OVER w AS psg
      FROM q WINDOW w AS (PARTITION BY server_id, wait_type ORDER BY captured_at)),
d AS (SELECT server_id, wait_type, CAST(captured_at AS DATE) AS day,
             CASE WHEN ok THEN waiting_tasks_count - ptc ELSE waiting_tasks_count END AS tasks,
             CASE WHEN ok THEN wait_time_ms - pw ELSE wait_time_ms END AS wait_ms,
             CASE WHEN ok THEN signal_wait_time_ms - psg ELSE signal_wait_time_ms END AS signal_ms
      FROM (SELECT *, (server_start_time = ps AND wait_time_ms >= pw) AS ok FROM p) WHERE pt IS NOT NULL),
g AS (SELECT server_id, day, wait_type, CAST(sum(tasks) AS BIGINT) AS tasks, CAST(sum(wait_ms) AS BIGINT) AS wait_ms,
             CAST(sum(signal_ms) AS BIGINT) AS signal_ms FROM d GROUP BY ALL)
SELECT *, CASE WHEN sum(wait_ms) OVER (PARTITION BY server_id, day) <> 0
               THEN wait_ms / sum(wait_ms) OVER (PARTITION BY server_id, day) END AS share
FROM g
