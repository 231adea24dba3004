-- Current scores of every cohort pair and of every pair stored or written back.
WITH pairs AS (
    SELECT u.user_id, i.item_id FROM user_factors u CROSS JOIN item_factors i WHERE u.user_id <= 10000
    UNION SELECT user_id, item_id FROM stored_scores
    UNION SELECT user_id, item_id FROM score_writebacks
),
scored AS (
    SELECT p.user_id, p.item_id, CASE WHEN len(u.features) > 0 AND len(i.features) > 0 AND len(u.features) = len(i.features) THEN coalesce(nullif(list_reduce(list_transform(list_zip(u.features, i.features), lambda x: x[1] * x[2]), lambda acc, x: acc + x, 0.0::DOUBLE), 'NaN'::DOUBLE), 0.0) END AS score
    FROM pairs p JOIN user_factors u ON u.user_id = p.user_id JOIN item_factors i ON i.item_id = p.item_id
)
SELECT user_id, item_id, score FROM scored WHERE score IS NOT NULL
