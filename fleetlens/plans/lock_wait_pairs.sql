SELECT DISTINCT w.server_id, w.captured_at, w.rsc_type, w.rsc_dbid, w.rsc_objid, w.req_spid AS waiter_spid,
       h.req_spid AS holder_spid
FROM lock_requests w JOIN lock_requests h
  ON h.server_id = w.server_id AND h.captured_at = w.captured_at AND h.rsc_type = w.rsc_type
 AND h.rsc_dbid = w.rsc_dbid AND h.rsc_objid = w.rsc_objid
WHERE w.rsc_objid <> 0 AND w.req_status = 'WAIT' AND h.req_status = 'GRANT' AND w.req_spid <> h.req_spid
