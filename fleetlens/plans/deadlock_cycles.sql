WITH RECURSIVE links AS (
  SELECT server_id, captured_at, session_id, min(blocking_session_id) AS blocker
  FROM requests WHERE blocking_session_id > 0 GROUP BY ALL),
walk AS (
  SELECT server_id, captured_at, session_id AS start, blocker AS cur, 1 AS depth, [session_id] AS seen FROM links
  UNION ALL
  SELECT w.server_id, w.captured_at, w.start, l.blocker, w.depth + 1, list_append(w.seen, w.cur)
  FROM walk w JOIN links l ON l.server_id = w.server_id AND l.captured_at = w.captured_at AND l.session_id = w.cur
  WHERE NOT list_contains(w.seen, w.cur))
SELECT DISTINCT server_id, captured_at, array_to_string(list_sort(seen), ',') AS members, CAST(len(seen) AS INT) AS size
FROM walk WHERE cur = start
