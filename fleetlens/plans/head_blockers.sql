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
                 FROM walk) WHERE rn = 1 AND NOT list_contains(seen, cur)),
h AS (
  SELECT l.server_id, l.captured_at, l.cur AS head_blocker, count(*) FILTER (WHERE k.blocker = l.cur) AS direct_blocked,
         count(*) AS total_blocked
  FROM last l JOIN links k ON k.server_id = l.server_id AND k.captured_at = l.captured_at AND k.session_id = l.start
  GROUP BY ALL)
SELECT h.server_id, h.captured_at, h.head_blocker, h.direct_blocked, h.total_blocked,
       EXISTS (SELECT 1 FROM requests r WHERE r.server_id = h.server_id AND r.captured_at = h.captured_at
               AND r.session_id = h.head_blocker) AS has_request,
       (SELECT min(s.login_name) FROM sessions s WHERE s.server_id = h.server_id AND s.captured_at = h.captured_at
               AND s.session_id = h.head_blocker) AS login_name
FROM h
