-- Stored scores of scorable pairs that differ from the current dot product by more than 0.001.
WITH cur AS (
    SELECT s.user_id, s.item_id, s.score AS stored, CASE WHEN len(u.features) > 0 AND len(i.features) > 0 AND len(u.features) = len(i.features) THEN coalesce(nullif(list_reduce(list_transform(list_zip(u.features, i.features), lambda x: x[1] * x[2]), lambda acc, x: acc + x, 0.0::DOUBLE), 'NaN'::DOUBLE), 0.0) END AS current
    FROM stored_scores s JOIN user_factors u ON u.user_id = s.user_id JOIN item_factors i ON i.item_id = s.item_id
)
SELECT user_id, item_id, stored, current, stored - current AS diff
FROM cur WHERE current IS NOT NULL AND abs(stored - current) > 0.001
