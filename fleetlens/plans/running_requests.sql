WITH r AS (SELECT DISTINCT * FROM requests WHERE status = 'running'),
s AS (SELECT DISTINCT server_id, captured_at, session_id, login_name, nt_user_name FROM sessions),
txt AS (
  SELECT server_id, handle, text FROM (
    SELECT server_id, handle, text, row_number() OVER (
      PARTITION BY server_id, handle ORDER BY (text IS NULL), captured_at DESC, text) AS rn
    FROM sql_text) WHERE rn = 1)
SELECT r.server_id, r.captured_at, r.session_id AS spid, r.request_id, txt.text AS sql_statement, r.start_time,
       s.login_name, s.nt_user_name, r.percent_complete, r.estimated_completion_time
FROM r JOIN s ON s.server_id = r.server_id AND s.captured_at = r.captured_at AND s.session_id = r.session_id
       JOIN txt ON txt.server_id = r.server_id AND txt.handle = r.plan_handle
