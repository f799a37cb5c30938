WITH i AS (SELECT DISTINCT * FROM index_stats),
o AS (SELECT DISTINCT server_id, object_id, name FROM db_objects WHERE type = 'U')
SELECT i.server_id, i.captured_at, i.object_id, i.index_id, o.name AS table_name, i.index_name AS unused_index_name
FROM i JOIN o ON o.server_id = i.server_id AND o.object_id = i.object_id
WHERE i.user_seeks = 0 AND i.user_scans = 0 AND i.user_lookups = 0
