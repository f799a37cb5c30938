WITH g AS (
  SELECT server_id, sql_handle, plan_handle, statement_start_offset, statement_end_offset, creation_time,
         min(captured_at) AS first_captured, max(captured_at) AS last_captured, count(DISTINCT captured_at) AS n_captures
  FROM query_stats GROUP BY ALL)
SELECT *, CAST(dense_rank() OVER (PARTITION BY server_id, sql_handle, plan_handle, statement_start_offset,
                                  statement_end_offset ORDER BY creation_time) AS INT) AS compile_no
FROM g
