WITH w AS (SELECT DISTINCT * FROM requests WHERE blocking_session_id > 0),
s AS (SELECT DISTINCT server_id, captured_at, session_id, login_name FROM sessions)
SELECT w.server_id, s.login_name, count(*) AS blocked_requests, count(DISTINCT w.captured_at) AS snapshots,
       CAST(sum(w.wait_time) AS BIGINT) AS wait_ms
FROM w LEFT JOIN s ON s.server_id = w.server_id AND s.captured_at = w.captured_at
                   AND s.session_id = w.blocking_session_id
GROUP BY ALL
