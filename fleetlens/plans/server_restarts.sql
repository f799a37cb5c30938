SELECT server_id, server_start_time, min(captured_at) AS first_seen, max(captured_at) AS last_seen,
       server_start_time > (SELECT min(w2.server_start_time) FROM wait_stats w2 WHERE w2.server_id = w.server_id)
         AS is_restart
FROM wait_stats w GROUP BY server_id, server_start_time
