SELECT server_id, captured_at, index_handle,
       CASE WHEN equality_columns IS NULL AND inequality_columns IS NULL THEN NULL
            ELSE 'CREATE INDEX [ix_missing_' || index_handle || '] ON ' || statement || ' ('
                 || concat_ws(', ', equality_columns, inequality_columns) || ')'
                 || CASE WHEN included_columns IS NOT NULL THEN ' INCLUDE (' || included_columns || ')' ELSE '' END
       END AS ddl
FROM (SELECT DISTINCT * FROM missing_index_details)
