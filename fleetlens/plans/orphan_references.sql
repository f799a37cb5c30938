WITH s AS (SELECT DISTINCT server_id, captured_at, session_id FROM sessions),
rq AS (SELECT DISTINCT server_id, captured_at, session_id FROM requests),
t AS (SELECT DISTINCT server_id, handle FROM sql_text),
p AS (SELECT DISTINCT server_id, plan_handle FROM query_plans),
o AS (SELECT DISTINCT server_id, object_id FROM db_objects),
g AS (SELECT DISTINCT server_id, captured_at, group_handle FROM missing_index_stats)
SELECT 'requests.session_id' AS relation, c.server_id, count(*) AS n_rows, count(*) FILTER (WHERE s.session_id IS NULL) AS n_orphans
FROM requests c LEFT JOIN s ON s.server_id = c.server_id AND s.captured_at = c.captured_at AND s.session_id = c.session_id
WHERE c.session_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'connections.session_id', c.server_id, count(*), count(*) FILTER (WHERE s.session_id IS NULL)
FROM connections c LEFT JOIN s ON s.server_id = c.server_id AND s.captured_at = c.captured_at AND s.session_id = c.session_id
WHERE c.session_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'lock_requests.req_spid', c.server_id, count(*), count(*) FILTER (WHERE s.session_id IS NULL)
FROM lock_requests c LEFT JOIN s ON s.server_id = c.server_id AND s.captured_at = c.captured_at AND s.session_id = c.req_spid
WHERE c.req_spid IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'requests.blocking_session_id', c.server_id, count(*), count(*) FILTER (WHERE rq.session_id IS NULL)
FROM requests c LEFT JOIN rq ON rq.server_id = c.server_id AND rq.captured_at = c.captured_at AND rq.session_id = c.blocking_session_id
WHERE c.blocking_session_id > 0 GROUP BY ALL
UNION ALL
SELECT 'requests.sql_handle', c.server_id, count(*), count(*) FILTER (WHERE t.handle IS NULL)
FROM requests c LEFT JOIN t ON t.server_id = c.server_id AND t.handle = c.sql_handle
WHERE c.sql_handle IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'query_stats.sql_handle', c.server_id, count(*), count(*) FILTER (WHERE t.handle IS NULL)
FROM query_stats c LEFT JOIN t ON t.server_id = c.server_id AND t.handle = c.sql_handle
WHERE c.sql_handle IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'query_stats.plan_handle', c.server_id, count(*), count(*) FILTER (WHERE p.plan_handle IS NULL)
FROM query_stats c LEFT JOIN p ON p.server_id = c.server_id AND p.plan_handle = c.plan_handle
WHERE c.plan_handle IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'lock_requests.rsc_objid', c.server_id, count(*), count(*) FILTER (WHERE o.object_id IS NULL)
FROM lock_requests c LEFT JOIN o ON o.server_id = c.server_id AND o.object_id = c.rsc_objid
WHERE c.rsc_objid > 0 GROUP BY ALL
UNION ALL
SELECT 'index_stats.object_id', c.server_id, count(*), count(*) FILTER (WHERE o.object_id IS NULL)
FROM index_stats c LEFT JOIN o ON o.server_id = c.server_id AND o.object_id = c.object_id
WHERE c.object_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'missing_index_details.index_group_handle', c.server_id, count(*), count(*) FILTER (WHERE g.group_handle IS NULL)
FROM missing_index_details c LEFT JOIN g ON g.server_id = c.server_id AND g.captured_at = c.captured_at AND g.group_handle = c.index_group_handle
WHERE c.index_group_handle IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'missing_index_details.object_id', c.server_id, count(*), count(*) FILTER (WHERE o.object_id IS NULL)
FROM missing_index_details c LEFT JOIN o ON o.server_id = c.server_id AND o.object_id = c.object_id
WHERE c.object_id IS NOT NULL GROUP BY ALL
