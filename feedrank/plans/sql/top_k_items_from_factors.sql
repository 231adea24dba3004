-- Each factor user's ten best scorable items (score descending, item id ascending).
WITH scored AS (
    SELECT u.user_id, i.item_id, CASE WHEN len(u.features) > 0 AND len(i.features) > 0 AND len(u.features) = len(i.features) THEN coalesce(nullif(list_reduce(list_transform(list_zip(u.features, i.features), lambda x: x[1] * x[2]), lambda acc, x: acc + x, 0.0::DOUBLE), 'NaN'::DOUBLE), 0.0) END AS score
    FROM user_factors u CROSS JOIN item_factors i
),
ranked AS (
    SELECT user_id, item_id, score,
           row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS position
    FROM scored WHERE score IS NOT NULL
)
SELECT user_id, position::INTEGER AS position, item_id, score FROM ranked WHERE position <= 10
