WITH o AS (SELECT DISTINCT server_id, object_id, name FROM db_objects),
c AS (SELECT server_id, rsc_objid AS object_id, count(*) AS locks FROM lock_requests WHERE rsc_objid > 0 GROUP BY ALL),
t AS (SELECT *, CAST(row_number() OVER (ORDER BY locks DESC, server_id, object_id) AS INT) AS rank FROM c)
SELECT t.server_id, t.object_id, o.name AS object_name, t.locks,
       t.locks / (SELECT count(*) FROM lock_requests) AS share, t.rank
FROM t LEFT JOIN o ON o.server_id = t.server_id AND o.object_id = t.object_id WHERE t.rank <= 10
