SELECT conv_id, CASE WHEN count(role) = count(*) THEN string_agg(role, ',' ORDER BY turn, role) END AS joined
FROM conversations GROUP BY conv_id
