WITH b AS (SELECT server_id, min(captured_at) AS f, max(captured_at) AS l FROM index_stats GROUP BY ALL HAVING min(captured_at) <> max(captured_at)),
fi AS (SELECT DISTINCT i.server_id, object_id, index_id, index_name, type_desc FROM index_stats i JOIN b ON b.server_id = i.server_id AND i.captured_at = b.f),
la AS (SELECT DISTINCT i.server_id, object_id, index_id, index_name, type_desc FROM index_stats i JOIN b ON b.server_id = i.server_id AND i.captured_at = b.l)
SELECT *, 'dropped' AS side FROM (SELECT * FROM fi EXCEPT SELECT * FROM la)
UNION ALL
SELECT *, 'added' AS side FROM (SELECT * FROM la EXCEPT SELECT * FROM fi)
