WITH o AS (SELECT DISTINCT server_id, object_id, name FROM db_objects)
SELECT l.server_id, l.rsc_objid AS object_id, o.name AS object_name,
       count(*) FILTER (WHERE req_status = 'GRANT') AS grants, count(*) FILTER (WHERE req_status = 'WAIT') AS waits,
       count(*) FILTER (WHERE req_status = 'CNVT') AS converts,
       count(DISTINCT CASE WHEN req_status = 'WAIT' THEN captured_at END) AS snapshots_waiting
FROM lock_requests l LEFT JOIN o ON o.server_id = l.server_id AND o.object_id = l.rsc_objid
WHERE l.rsc_objid <> 0 GROUP BY ALL
