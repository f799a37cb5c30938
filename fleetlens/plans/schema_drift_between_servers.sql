WITH o AS (SELECT DISTINCT server_id, schema_name, name, type FROM db_objects),
ref AS (SELECT schema_name, name, type FROM o WHERE server_id = (SELECT min(server_id) FROM o)),
oth AS (SELECT DISTINCT server_id FROM o WHERE server_id <> (SELECT min(server_id) FROM o))
SELECT o.server_id, o.schema_name, o.name, o.type, 'server_only' AS side FROM o
WHERE o.server_id <> (SELECT min(server_id) FROM o)
  AND NOT EXISTS (SELECT 1 FROM ref WHERE ref.schema_name = o.schema_name AND ref.name = o.name AND ref.type = o.type)
UNION ALL
SELECT s.server_id, ref.schema_name, ref.name, ref.type, 'reference_only' FROM oth s, ref
WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.server_id = s.server_id AND o.schema_name = ref.schema_name
                  AND o.name = ref.name AND o.type = ref.type)
