WITH q AS (SELECT DISTINCT * FROM index_stats WHERE user_seeks IS NOT NULL AND user_scans IS NOT NULL
             AND user_lookups IS NOT NULL AND user_updates IS NOT NULL),
p AS (SELECT *, lag(captured_at) OVER w AS pt, lag(user_seeks) OVER w AS a, lag(user_scans) OVER w AS b,
             lag(user_lookups) OVER w AS c, lag(user_updates) OVER w AS d
      FROM q WINDOW w AS (PARTITION BY server_id, object_id, index_id ORDER BY captured_at))
SELECT server_id, object_id, index_id, pt AS interval_start, captured_at AS interval_end,
       CASE WHEN ok THEN user_seeks - a ELSE user_seeks END AS seeks,
       CASE WHEN ok THEN user_scans - b ELSE user_scans END AS scans,
       CASE WHEN ok THEN user_lookups - c ELSE user_lookups END AS lookups,
       CASE WHEN ok THEN user_updates - d ELSE user_updates END AS updates
FROM (SELECT *, (user_seeks >= a AND user_scans >= b AND user_lookups >= c AND user_updates >= d) AS ok FROM p)
WHERE pt IS NOT NULL
