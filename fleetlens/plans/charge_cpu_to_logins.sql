WITH c AS (
  SELECT server_id, sql_handle, captured_at AS t, creation_time AS c, execution_count AS e, total_worker_time AS w,
         lag(captured_at) OVER o AS pt, lag(creation_time) OVER o AS pc, lag(execution_count) OVER o AS pe,
         lag(total_worker_time) OVER o AS pw
  FROM (SELECT DISTINCT * FROM query_stats)
  WINDOW o AS (PARTITION BY server_id, sql_handle, plan_handle, statement_start_offset, statement_end_offset
               ORDER BY captured_at)),
cost AS (SELECT server_id, sql_handle, sum(CASE WHEN c = pc AND e >= pe THEN w - pw ELSE w END)::DOUBLE AS cpu
         FROM c WHERE pt IS NOT NULL GROUP BY ALL),
r AS (SELECT DISTINCT * FROM requests), s AS (SELECT DISTINCT * FROM sessions),
runs AS (SELECT r.server_id, r.sql_handle, s.login_name,
                1.0::DOUBLE / count(*) OVER (PARTITION BY r.server_id, r.sql_handle) AS weight
         FROM r LEFT JOIN s ON s.server_id = r.server_id AND s.captured_at = r.captured_at AND s.session_id = r.session_id),
parts AS (SELECT cost.server_id, login_name, cost.sql_handle, sum(cpu * coalesce(weight, 1)) AS part
          FROM cost LEFT JOIN runs ON runs.server_id = cost.server_id AND runs.sql_handle = cost.sql_handle GROUP BY ALL)
SELECT server_id, login_name, count(*) AS statements, sum(part) AS worker_time,
       sum(part) / nullif((SELECT sum(cpu) FROM cost WHERE cost.server_id = parts.server_id), 0) AS share
FROM parts GROUP BY server_id, login_name
