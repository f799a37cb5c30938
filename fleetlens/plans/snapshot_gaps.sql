WITH slots AS (
  SELECT DISTINCT 'requests' AS table_name, server_id, time_bucket(INTERVAL 15 MINUTE, captured_at) AS slot_start, 15 AS m FROM requests
  UNION ALL SELECT DISTINCT 'query_stats', server_id, date_trunc('hour', captured_at), 60 FROM query_stats
  UNION ALL SELECT DISTINCT 'index_stats', server_id, date_trunc('day', captured_at), 1440 FROM index_stats),
span AS (SELECT table_name, server_id, m, min(slot_start) AS lo, max(slot_start) AS hi FROM slots GROUP BY ALL),
every AS (SELECT table_name, server_id, unnest(generate_series(lo, hi, to_minutes(CAST(m AS BIGINT)))) AS slot_start FROM span)
SELECT e.table_name, e.server_id, CAST(e.slot_start AS TIMESTAMP) AS slot_start FROM every e
WHERE NOT EXISTS (SELECT 1 FROM slots s WHERE s.table_name = e.table_name AND s.server_id = e.server_id
                  AND s.slot_start = e.slot_start)
