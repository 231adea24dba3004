-- Lists ordered by double score (ties in list order) with a status per request.
WITH req AS (SELECT DISTINCT request_id, user_id, items FROM rank_requests),
pos AS (
    SELECT request_id, user_id, unnest(items) AS item_id, unnest(generate_series(1, len(items))) AS position
    FROM req
),
scored AS (
    SELECT p.request_id, p.item_id, p.position, CASE WHEN len(u.features) > 0 AND len(i.features) > 0 AND len(u.features) = len(i.features) THEN coalesce(nullif(list_reduce(list_transform(list_zip(u.features, i.features), lambda x: x[1] * x[2]), lambda acc, x: acc + x, 0.0::DOUBLE), 'NaN'::DOUBLE), 0.0) END AS score
    FROM pos p LEFT JOIN user_factors u ON u.user_id = p.user_id LEFT JOIN item_factors i ON i.item_id = p.item_id
),
agg AS (
    SELECT request_id, bool_or(score IS NULL) AS unscorable,
           list(item_id ORDER BY score DESC, position) AS ranked
    FROM scored GROUP BY request_id
)
SELECT r.request_id, r.user_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM user_factors u WHERE u.user_id = r.user_id) THEN 'unknown_user'
            WHEN coalesce(a.unscorable, false) THEN 'unknown_item'
            ELSE 'ok' END AS status,
       CASE WHEN NOT EXISTS (SELECT 1 FROM user_factors u WHERE u.user_id = r.user_id) THEN NULL
            WHEN coalesce(a.unscorable, false) THEN NULL
            ELSE coalesce(a.ranked, []::BIGINT[]) END AS ranked_items
FROM req r LEFT JOIN agg a ON a.request_id = r.request_id
