SELECT DISTINCT l.server_id, l.captured_at, o.name AS object_name, l.req_spid, s.login_name AS loginame
FROM lock_requests l
JOIN sessions s ON s.server_id = l.server_id AND s.captured_at = l.captured_at AND s.session_id = l.req_spid
JOIN db_objects o ON o.server_id = l.server_id AND o.object_id = l.rsc_objid
