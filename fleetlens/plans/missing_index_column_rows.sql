WITH d AS (SELECT DISTINCT server_id, captured_at, index_handle, equality_columns, inequality_columns, included_columns
           FROM missing_index_details),
l AS (SELECT server_id, captured_at, index_handle, 'EQUALITY' AS usage, equality_columns AS lst FROM d
      UNION ALL SELECT server_id, captured_at, index_handle, 'INEQUALITY', inequality_columns FROM d
      UNION ALL SELECT server_id, captured_at, index_handle, 'INCLUDE', included_columns FROM d),
t AS (SELECT *, string_split(lst, ',') AS toks FROM l WHERE lst IS NOT NULL AND trim(lst, ' ') <> ''),
u AS (SELECT server_id, captured_at, index_handle, usage, unnest(range(1, len(toks) + 1)) AS pos, toks FROM t),
v AS (SELECT server_id, captured_at, index_handle, usage, pos, trim(toks[pos], ' ') AS tok FROM u)
SELECT server_id, captured_at, index_handle, usage, CAST(pos AS BIGINT) AS pos,
       CASE WHEN starts_with(tok, '[') AND ends_with(tok, ']') AND length(tok) >= 2 THEN substr(tok, 2, length(tok) - 2)
            ELSE tok END AS column_name
FROM v
