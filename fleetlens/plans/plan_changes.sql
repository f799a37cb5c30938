SELECT server_id, sql_handle, statement_start_offset, count(DISTINCT plan_handle) AS n_plans,
       array_to_string(list_sort(list(DISTINCT plan_handle)), ',') AS plans
FROM query_stats GROUP BY ALL HAVING count(DISTINCT plan_handle) >= 2
