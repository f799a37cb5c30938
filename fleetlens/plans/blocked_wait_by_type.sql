SELECT server_id, wait_type, count(*) AS requests, CAST(sum(wait_time) AS BIGINT) AS wait_ms,
       max(wait_time) AS max_wait_ms
FROM (SELECT DISTINCT * FROM requests WHERE blocking_session_id > 0) GROUP BY ALL
