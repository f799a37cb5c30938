WITH r AS (SELECT DISTINCT * FROM requests),
txt AS (
  SELECT server_id, handle, text FROM (
    SELECT server_id, handle, text, row_number() OVER (
      PARTITION BY server_id, handle ORDER BY (text IS NULL), captured_at DESC, text) AS rn
    FROM sql_text) WHERE rn = 1),
p AS (
  SELECT w.server_id, w.captured_at, w.session_id AS spid, w.request_id, w.sql_handle,
         w.blocking_session_id AS blocking_spid, b.request_id AS blocking_request_id,
         b.session_id IS NOT NULL AS has_blocker, coalesce(b.sql_handle, w.sql_handle) AS bh,
         w.wait_type, w.wait_time
  FROM r w LEFT JOIN r b ON b.server_id = w.server_id AND b.captured_at = w.captured_at
                        AND b.session_id = w.blocking_session_id
  WHERE w.blocking_session_id > 0)
SELECT p.server_id, p.captured_at, p.spid, p.request_id, t1.text AS sql_statement, p.blocking_spid,
       p.blocking_request_id, CASE WHEN p.has_blocker THEN t2.text ELSE 'Unknown' END AS blocking_sql_statement,
       p.wait_type, p.wait_time // 1000 AS wait_time_sec
FROM p JOIN txt t1 ON t1.server_id = p.server_id AND t1.handle = p.sql_handle
       LEFT JOIN txt t2 ON t2.server_id = p.server_id AND t2.handle = p.bh
WHERE NOT p.has_blocker OR t2.handle IS NOT NULL
