-- Per requesting user: known to the model, and distinct requests.
SELECT r.user_id,
       EXISTS (SELECT 1 FROM user_factors u WHERE u.user_id = r.user_id) AS is_known,
       count(DISTINCT r.request_id) AS requests
FROM rank_requests r GROUP BY r.user_id
