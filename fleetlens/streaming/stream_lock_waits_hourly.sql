SELECT server_id, date_trunc('hour', captured_at) AS window_start, count(*) AS locks,
       count(*) FILTER (WHERE req_status = 'WAIT') AS waiting,
       count(DISTINCT CASE WHEN req_status = 'WAIT' THEN (captured_at, req_spid) END) AS waiting_sessions,
       count(DISTINCT captured_at) AS snapshots
FROM lock_requests GROUP BY ALL
