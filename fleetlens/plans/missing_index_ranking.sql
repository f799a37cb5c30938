WITH st AS (SELECT DISTINCT server_id, captured_at, group_handle,
                   (avg_total_user_cost * avg_user_impact) * (user_seeks + user_scans) AS severity
            FROM missing_index_stats),
cand AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY server_id, captured_at
                                                     ORDER BY severity DESC, group_handle) AS rn FROM st)
         WHERE rn <= 1000),
d AS (SELECT DISTINCT * FROM missing_index_details),
o AS (SELECT DISTINCT server_id, object_id, name FROM db_objects),
j AS (SELECT c.server_id, c.captured_at, c.group_handle, d.index_handle, o.name, c.severity,
             d.equality_columns, d.inequality_columns, d.included_columns,
             row_number() OVER (PARTITION BY c.server_id, c.captured_at
                                ORDER BY c.severity DESC, c.group_handle, d.index_handle) AS rn2
      FROM cand c JOIN d ON d.server_id = c.server_id AND d.captured_at = c.captured_at
                         AND d.index_group_handle = c.group_handle
                  JOIN o ON o.server_id = c.server_id AND o.object_id = d.object_id)
SELECT server_id, captured_at, group_handle, index_handle, name, severity, equality_columns,
       inequality_columns, included_columns FROM j WHERE rn2 <= 100
