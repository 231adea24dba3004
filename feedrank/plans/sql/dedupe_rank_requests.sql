-- One row per request id; redelivered copies are identical.
SELECT DISTINCT request_id, user_id, items, requested_at FROM rank_requests
