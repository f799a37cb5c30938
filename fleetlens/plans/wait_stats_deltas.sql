WITH q AS (SELECT DISTINCT * FROM wait_stats),
p AS (SELECT *, lag(captured_at) OVER w AS pt, lag(server_start_time) OVER w AS ps,
             lag(waiting_tasks_count) OVER w AS ptc, lag(wait_time_ms) OVER w AS pw, lag(signal_wait_time_ms) OVER w AS psg
      FROM q WINDOW w AS (PARTITION BY server_id, wait_type ORDER BY captured_at))
SELECT server_id, wait_type, pt AS interval_start, captured_at AS interval_end,
       CASE WHEN ok THEN waiting_tasks_count - ptc ELSE waiting_tasks_count END AS tasks,
       CASE WHEN ok THEN wait_time_ms - pw ELSE wait_time_ms END AS wait_ms,
       CASE WHEN ok THEN signal_wait_time_ms - psg ELSE signal_wait_time_ms END AS signal_ms
FROM (SELECT *, (server_start_time = ps AND wait_time_ms >= pw) AS ok FROM p) WHERE pt IS NOT NULL
