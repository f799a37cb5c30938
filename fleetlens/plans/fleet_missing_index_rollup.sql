WITH s AS (SELECT DISTINCT server_id, captured_at, group_handle,
                  (avg_total_user_cost * avg_user_impact) * (user_seeks + user_scans) AS severity
           FROM missing_index_stats m
           WHERE captured_at = (SELECT max(captured_at) FROM missing_index_stats m2 WHERE m2.server_id = m.server_id)),
d AS (SELECT DISTINCT * FROM missing_index_details)
SELECT d.statement, d.equality_columns, d.inequality_columns, d.included_columns, count(DISTINCT s.server_id) AS servers,
       sum(s.severity) AS total_severity, max(s.severity) AS max_severity
FROM s JOIN d ON d.server_id = s.server_id AND d.captured_at = s.captured_at AND d.index_group_handle = s.group_handle
GROUP BY ALL
