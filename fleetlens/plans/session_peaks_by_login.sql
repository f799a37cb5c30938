WITH c AS (SELECT server_id, captured_at, login_name, count(*) AS n
           FROM (SELECT DISTINCT * FROM sessions WHERE is_user_process) GROUP BY ALL)
SELECT server_id, login_name, max(n) AS peak_sessions, count(*) AS snapshots, avg(n) AS avg_sessions
FROM c GROUP BY ALL
