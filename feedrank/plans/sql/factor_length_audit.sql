-- Factor rows that are null, empty or not of length 100.
SELECT 'user' AS kind, user_id AS id, len(features)::INTEGER AS length FROM user_factors
WHERE features IS NULL OR len(features) <> 100
UNION ALL
SELECT 'item' AS kind, item_id AS id, len(features)::INTEGER AS length FROM item_factors
WHERE features IS NULL OR len(features) <> 100
