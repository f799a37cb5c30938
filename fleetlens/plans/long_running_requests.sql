WITH r AS (SELECT DISTINCT * FROM requests WHERE total_elapsed_time >= 60000),
s AS (SELECT DISTINCT server_id, captured_at, session_id, login_name FROM sessions WHERE is_user_process),
txt AS (
  SELECT server_id, handle, text FROM (
    SELECT server_id, handle, text, row_number() OVER (
      PARTITION BY server_id, handle ORDER BY (text IS NULL), captured_at DESC, text) AS rn
    FROM sql_text) WHERE rn = 1)
SELECT r.server_id, r.captured_at, r.session_id, r.request_id, r.status, r.command, r.total_elapsed_time,
       r.cpu_time, s.login_name, txt.text
FROM r JOIN s ON s.server_id = r.server_id AND s.captured_at = r.captured_at AND s.session_id = r.session_id
       LEFT JOIN txt ON txt.server_id = r.server_id AND txt.handle = r.sql_handle
