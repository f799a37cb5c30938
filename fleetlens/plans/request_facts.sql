WITH r AS (SELECT DISTINCT * FROM requests),
s AS (SELECT DISTINCT server_id, captured_at, session_id, login_name, host_name, program_name, is_user_process FROM sessions),
c AS (SELECT server_id, captured_at, session_id, client_net_address FROM (
        SELECT *, row_number() OVER (PARTITION BY server_id, captured_at, session_id
                                     ORDER BY (parent_connection_id IS NOT NULL), connection_id) AS rn
        FROM (SELECT DISTINCT * FROM connections WHERE session_id IS NOT NULL)) WHERE rn = 1)
SELECT r.*, s.login_name, s.host_name, s.program_name, s.is_user_process, c.client_net_address
FROM r LEFT JOIN s ON s.server_id = r.server_id AND s.captured_at = r.captured_at AND s.session_id = r.session_id
       LEFT JOIN c ON c.server_id = r.server_id AND c.captured_at = r.captured_at AND c.session_id = r.session_id
