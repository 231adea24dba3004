-- Stored scores plus every requested pair that is not stored and is scorable.
WITH pairs AS (
    SELECT DISTINCT user_id, item_id FROM (SELECT user_id, unnest(items) AS item_id FROM rank_requests)
),
fresh AS (
    SELECT p.user_id, p.item_id, CASE WHEN len(u.features) > 0 AND len(i.features) > 0 AND len(u.features) = len(i.features) THEN coalesce(nullif(list_reduce(list_transform(list_zip(u.features, i.features), lambda x: x[1] * x[2]), lambda acc, x: acc + x, 0.0::DOUBLE), 'NaN'::DOUBLE), 0.0) END AS score
    FROM pairs p JOIN user_factors u ON u.user_id = p.user_id JOIN item_factors i ON i.item_id = p.item_id
    WHERE NOT EXISTS (SELECT 1 FROM stored_scores s WHERE s.user_id = p.user_id AND s.item_id = p.item_id)
)
SELECT user_id, item_id, score FROM stored_scores
UNION ALL
SELECT user_id, item_id, score FROM fresh WHERE score IS NOT NULL
