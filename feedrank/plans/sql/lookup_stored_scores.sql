-- Stored scores of all requested (user, item) pairs.
WITH pairs AS (
    SELECT DISTINCT user_id, item_id FROM (SELECT user_id, unnest(items) AS item_id FROM rank_requests)
)
SELECT s.user_id, s.item_id, s.score
FROM stored_scores s
WHERE EXISTS (SELECT 1 FROM pairs p WHERE p.user_id = s.user_id AND p.item_id = s.item_id)
