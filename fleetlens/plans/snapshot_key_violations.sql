WITH k AS (
  SELECT 'requests' AS table_name, concat_ws('|', coalesce(CAST(server_id AS VARCHAR), ''), coalesce(strftime(captured_at, '%Y-%m-%d %H:%M:%S.%f'), ''), coalesce(CAST(session_id AS VARCHAR), ''), coalesce(CAST(request_id AS VARCHAR), '')) AS key_text, md5(CAST(r AS VARCHAR)) AS v FROM (SELECT *, requests AS r FROM requests)
  UNION ALL
  SELECT 'sessions', concat_ws('|', coalesce(CAST(server_id AS VARCHAR), ''), coalesce(strftime(captured_at, '%Y-%m-%d %H:%M:%S.%f'), ''), coalesce(CAST(session_id AS VARCHAR), '')), md5(CAST(r AS VARCHAR)) FROM (SELECT *, sessions AS r FROM sessions)
  UNION ALL
  SELECT 'connections', concat_ws('|', coalesce(CAST(server_id AS VARCHAR), ''), coalesce(strftime(captured_at, '%Y-%m-%d %H:%M:%S.%f'), ''), coalesce(connection_id, '')), md5(CAST(r AS VARCHAR)) FROM (SELECT *, connections AS r FROM connections)
  UNION ALL
  SELECT 'query_stats', concat_ws('|', coalesce(CAST(server_id AS VARCHAR), ''), coalesce(strftime(captured_at, '%Y-%m-%d %H:%M:%S.%f'), ''), coalesce(sql_handle, ''), coalesce(plan_handle, ''), coalesce(CAST(statement_start_offset AS VARCHAR), ''), coalesce(CAST(statement_end_offset AS VARCHAR), '')), md5(CAST(r AS VARCHAR)) FROM (SELECT *, query_stats AS r FROM query_stats)
  UNION ALL
  SELECT 'wait_stats', concat_ws('|', coalesce(CAST(server_id AS VARCHAR), ''), coalesce(strftime(captured_at, '%Y-%m-%d %H:%M:%S.%f'), ''), coalesce(wait_type, '')), md5(CAST(r AS VARCHAR)) FROM (SELECT *, wait_stats AS r FROM wait_stats)
  UNION ALL
  SELECT 'index_stats', concat_ws('|', coalesce(CAST(server_id AS VARCHAR), ''), coalesce(strftime(captured_at, '%Y-%m-%d %H:%M:%S.%f'), ''), coalesce(CAST(object_id AS VARCHAR), ''), coalesce(CAST(index_id AS VARCHAR), '')), md5(CAST(r AS VARCHAR)) FROM (SELECT *, index_stats AS r FROM index_stats)
  UNION ALL
  SELECT 'missing_index_stats', concat_ws('|', coalesce(CAST(server_id AS VARCHAR), ''), coalesce(strftime(captured_at, '%Y-%m-%d %H:%M:%S.%f'), ''), coalesce(CAST(group_handle AS VARCHAR), '')), md5(CAST(r AS VARCHAR)) FROM (SELECT *, missing_index_stats AS r FROM missing_index_stats)
  UNION ALL
  SELECT 'missing_index_details', concat_ws('|', coalesce(CAST(server_id AS VARCHAR), ''), coalesce(strftime(captured_at, '%Y-%m-%d %H:%M:%S.%f'), ''), coalesce(CAST(index_handle AS VARCHAR), '')), md5(CAST(r AS VARCHAR)) FROM (SELECT *, missing_index_details AS r FROM missing_index_details))
SELECT table_name, key_text, count(*) AS n_rows, count(DISTINCT v) AS n_versions FROM k GROUP BY ALL HAVING count(*) >= 2
