WITH RECURSIVE links AS (
  SELECT server_id, captured_at, session_id, min(blocking_session_id) AS blocker
  FROM requests WHERE blocking_session_id > 0 GROUP BY ALL),
walk AS (
  SELECT server_id, captured_at, session_id AS start, blocker AS cur, 1 AS depth, [session_id] AS seen FROM links
  UNION ALL
  SELECT w.server_id, w.captured_at, w.start, l.blocker, w.depth + 1, list_append(w.seen, w.cur)
  FROM walk w JOIN links l ON l.server_id = w.server_id AND l.captured_at = w.captured_at AND l.session_id = w.cur
  WHERE NOT list_contains(w.seen, w.cur)),
last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY server_id, captured_at, start ORDER BY depth DESC) AS rn
                 FROM walk) WHERE rn = 1)
SELECT l.server_id, l.captured_at, l.start AS session_id, k.blocker,
       CASE WHEN list_contains(l.seen, l.cur) THEN NULL ELSE l.cur END AS head_blocker,
       CAST(CASE WHEN list_contains(l.seen, l.cur) THEN NULL ELSE l.depth END AS INT) AS depth,
       list_contains(l.seen, l.cur) AS in_cycle
FROM last l JOIN links k ON k.server_id = l.server_id AND k.captured_at = l.captured_at AND k.session_id = l.start
