WITH c AS (SELECT DISTINCT * FROM connections WHERE session_id IS NOT NULL),
s AS (SELECT DISTINCT server_id, captured_at, session_id, host_name, program_name, login_name FROM sessions)
SELECT c.server_id, c.captured_at, c.client_net_address, s.host_name, s.program_name, s.login_name,
       count(*) AS connections
FROM c JOIN s ON s.server_id = c.server_id AND s.captured_at = c.captured_at AND s.session_id = c.session_id
GROUP BY ALL
