WITH req AS (SELECT DISTINCT * FROM requests),
w AS (SELECT * FROM req WHERE wait_time > 0 AND wait_type NOT IN ('SLEEP_TASK', 'BROKER_TASK_STOP',
  'SQLTRACE_BUFFER_FLUSH', 'CLR_AUTO_EVENT', 'CLR_MANUAL_EVENT', 'LAZYWRITER_SLEEP')),
m AS (SELECT s.server_id, s.captured_at, count(w.wait_time) AS waiting, CAST(coalesce(sum(w.wait_time), 0) AS BIGINT) AS waited_ms
  FROM (SELECT DISTINCT server_id, captured_at FROM req) s LEFT JOIN w USING (server_id, captured_at) GROUP BY ALL),
slow AS (SELECT * FROM m JOIN (SELECT server_id, median(waited_ms) AS usual_ms FROM m GROUP BY server_id) USING (server_id)
  WHERE waited_ms > 0 AND waited_ms >= 10 * usual_ms),
named AS (SELECT w.*, s.login_name FROM w LEFT JOIN (SELECT DISTINCT server_id, captured_at, session_id, login_name FROM sessions) s
  USING (server_id, captured_at, session_id)),
cause AS (SELECT server_id, captured_at, 1 AS kind, wait_type AS v, wait_time FROM named
  UNION ALL SELECT server_id, captured_at, 2, sql_handle, wait_time FROM named
  UNION ALL SELECT server_id, captured_at, 3, login_name, wait_time FROM named),
best AS (SELECT server_id, captured_at, kind, v FROM cause WHERE v IS NOT NULL GROUP BY server_id, captured_at, kind, v
  QUALIFY row_number() OVER (PARTITION BY server_id, captured_at, kind ORDER BY sum(wait_time) DESC, v) = 1),
t AS (SELECT server_id, handle, text FROM sql_text WHERE text IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY server_id, handle ORDER BY captured_at DESC, text) = 1)
SELECT slow.server_id, slow.captured_at, waiting, waited_ms, usual_ms, a.v AS top_wait_type, b.v AS top_sql_handle,
  t.text AS top_statement, c.v AS top_login
FROM slow LEFT JOIN best a ON a.server_id = slow.server_id AND a.captured_at = slow.captured_at AND a.kind = 1
LEFT JOIN best b ON b.server_id = slow.server_id AND b.captured_at = slow.captured_at AND b.kind = 2
LEFT JOIN best c ON c.server_id = slow.server_id AND c.captured_at = slow.captured_at AND c.kind = 3
LEFT JOIN t ON t.server_id = slow.server_id AND t.handle = b.v
