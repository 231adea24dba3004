-- Stored scores whose user or item has no usable vector.
WITH flags AS (
    SELECT s.user_id, s.item_id, s.score,
           NOT EXISTS (SELECT 1 FROM user_factors u WHERE u.user_id = s.user_id AND len(u.features) > 0) AS um,
           NOT EXISTS (SELECT 1 FROM item_factors i WHERE i.item_id = s.item_id AND len(i.features) > 0) AS im
    FROM stored_scores s
)
SELECT user_id, item_id, score,
       CASE WHEN um AND im THEN 'both' WHEN um THEN 'user' ELSE 'item' END AS missing
FROM flags WHERE um OR im
