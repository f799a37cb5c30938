SELECT server_id, captured_at, count(DISTINCT session_id) AS blocked_sessions, max(wait_time) AS max_wait_time,
       count(DISTINCT blocking_session_id) AS head_count
FROM requests WHERE blocking_session_id > 0 GROUP BY ALL HAVING count(DISTINCT session_id) >= 5
