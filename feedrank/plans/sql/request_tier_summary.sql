-- Per UTC day and tier: positions served and requests touched.
WITH req AS (SELECT DISTINCT request_id, user_id, items, requested_at FROM rank_requests),
pos AS (
    SELECT request_id, user_id, requested_at, unnest(items) AS item_id,
           unnest(generate_series(1, len(items)))::INTEGER AS position
    FROM req
),
resolved AS (
    SELECT p.request_id, p.position, p.user_id, p.item_id, p.requested_at,
           coalesce(s.score, CASE WHEN len(u.features) > 0 AND len(i.features) > 0 AND len(u.features) = len(i.features) THEN coalesce(nullif(list_reduce(list_transform(list_zip(u.features, i.features), lambda x: x[1] * x[2]), lambda acc, x: acc + x, 0.0::DOUBLE), 'NaN'::DOUBLE), 0.0) END, 0.0) AS score,
           CASE WHEN s.score IS NOT NULL THEN 'stored'
                WHEN (CASE WHEN len(u.features) > 0 AND len(i.features) > 0 AND len(u.features) = len(i.features) THEN coalesce(nullif(list_reduce(list_transform(list_zip(u.features, i.features), lambda x: x[1] * x[2]), lambda acc, x: acc + x, 0.0::DOUBLE), 'NaN'::DOUBLE), 0.0) END) IS NOT NULL THEN 'computed'
                ELSE 'default' END AS tier
    FROM pos p
    LEFT JOIN stored_scores s ON s.user_id = p.user_id AND s.item_id = p.item_id
    LEFT JOIN user_factors u ON u.user_id = p.user_id
    LEFT JOIN item_factors i ON i.item_id = p.item_id
)
SELECT CAST(requested_at AS DATE) AS day, tier, count(*) AS positions, count(DISTINCT request_id) AS requests
FROM resolved GROUP BY 1, 2
