WITH l AS (SELECT DISTINCT server_id, captured_at, object_id, index_id, index_name FROM index_stats i
           WHERE captured_at = (SELECT max(captured_at) FROM index_stats i2 WHERE i2.server_id = i.server_id)),
o AS (SELECT DISTINCT server_id, object_id, name FROM db_objects)
SELECT l.server_id, l.object_id, o.name AS table_name, count(*) AS n_indexes,
       coalesce(string_agg(l.index_name, ',' ORDER BY l.index_id, l.index_name) FILTER (WHERE l.index_name IS NOT NULL), '') AS index_names
FROM l LEFT JOIN o ON o.server_id = l.server_id AND o.object_id = l.object_id GROUP BY ALL
