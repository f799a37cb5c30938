SELECT s.server_id, s.login_name, c.client_net_address, min(s.captured_at) AS first_seen
FROM sessions s JOIN connections c ON s.server_id = c.server_id AND s.captured_at = c.captured_at AND s.session_id = c.session_id
WHERE c.client_net_address IS NOT NULL
GROUP BY ALL
