WITH r AS (SELECT DISTINCT * FROM requests),
txt AS (
  SELECT server_id, handle, text FROM (
    SELECT server_id, handle, text, row_number() OVER (
      PARTITION BY server_id, handle ORDER BY (text IS NULL), captured_at DESC, text) AS rn
    FROM sql_text) WHERE rn = 1)
SELECT r.server_id, r.captured_at, r.session_id, r.request_id, r.status, r.start_time, r.command, txt.text,
       r.sql_handle, r.plan_handle, r.blocking_session_id, r.wait_type, r.wait_time, r.cpu_time,
       r.total_elapsed_time, r.reads, r.writes, r.logical_reads, r.transaction_isolation_level,
       r.percent_complete, r.estimated_completion_time
FROM r JOIN txt ON txt.server_id = r.server_id AND txt.handle = r.sql_handle
