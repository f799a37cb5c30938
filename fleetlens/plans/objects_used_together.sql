WITH u AS (SELECT DISTINCT server_id, captured_at, req_spid, rsc_objid AS o FROM lock_requests WHERE rsc_objid > 0),
total AS (SELECT server_id, count(*) AS n FROM (SELECT DISTINCT server_id, captured_at, req_spid FROM u) GROUP BY server_id),
per AS (SELECT server_id, o, count(*) AS n FROM u GROUP BY ALL),
pair AS (SELECT a.server_id, a.o AS object_a, b.o AS object_b, count(*) AS together
  FROM u a JOIN u b ON a.server_id = b.server_id AND a.captured_at = b.captured_at AND a.req_spid = b.req_spid AND a.o < b.o
  GROUP BY ALL),
names AS (SELECT DISTINCT server_id, object_id, name FROM db_objects)
SELECT pair.server_id, object_a, object_b, x.name AS name_a, y.name AS name_b, pa.n AS sessions_a, pb.n AS sessions_b,
  together, together * total.n / (pa.n * pb.n) AS lift
FROM pair JOIN total ON total.server_id = pair.server_id
JOIN per pa ON pa.server_id = pair.server_id AND pa.o = object_a
JOIN per pb ON pb.server_id = pair.server_id AND pb.o = object_b
LEFT JOIN names x ON x.server_id = pair.server_id AND x.object_id = object_a
LEFT JOIN names y ON y.server_id = pair.server_id AND y.object_id = object_b
