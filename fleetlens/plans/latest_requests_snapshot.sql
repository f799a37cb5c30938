SELECT DISTINCT * FROM requests r
WHERE captured_at = (SELECT max(captured_at) FROM requests r2 WHERE r2.server_id = r.server_id)
