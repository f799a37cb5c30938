SELECT server_id, sql_handle, plan_handle, statement_start_offset, statement_end_offset, captured_at, creation_time,
       last_execution_time, execution_count, total_worker_time, last_worker_time, min_worker_time, max_worker_time,
       total_physical_reads, total_logical_reads, max_physical_reads, max_logical_reads, total_elapsed_time,
       max_elapsed_time
FROM (SELECT *, row_number() OVER (PARTITION BY server_id, sql_handle, plan_handle, statement_start_offset,
                                   statement_end_offset ORDER BY captured_at DESC) AS rn
      FROM (SELECT DISTINCT * FROM query_stats)) WHERE rn = 1
