SELECT server_id, CASE transaction_isolation_level WHEN 0 THEN 'Unspecified' WHEN 1 THEN 'READ UNCOMMITTED'
  WHEN 2 THEN 'READ COMMITTED' WHEN 3 THEN 'REPEATABLE' WHEN 4 THEN 'SERIALIZABLE' WHEN 5 THEN 'SNAPSHOT'
  ELSE 'UNKNOWN' END AS isolation_level, count(*) AS requests, count(DISTINCT (captured_at, session_id)) AS sessions
FROM (SELECT DISTINCT * FROM requests) GROUP BY ALL
