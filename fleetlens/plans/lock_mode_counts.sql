SELECT server_id, rsc_type, req_mode, req_status, count(*) AS n, count(DISTINCT (captured_at, req_spid)) AS sessions
FROM lock_requests GROUP BY ALL
