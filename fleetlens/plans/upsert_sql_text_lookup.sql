WITH t AS (SELECT server_id, handle, text FROM (
    SELECT server_id, handle, text, row_number() OVER (
      PARTITION BY server_id, handle ORDER BY (text IS NULL), captured_at DESC, text) AS rn
    FROM sql_text) WHERE rn = 1)
SELECT s.server_id, s.handle, t.text, min(s.captured_at) AS first_seen, max(s.captured_at) AS last_seen,
       count(DISTINCT s.captured_at) AS n_captures
FROM sql_text s JOIN t ON t.server_id = s.server_id AND t.handle = s.handle GROUP BY s.server_id, s.handle, t.text
