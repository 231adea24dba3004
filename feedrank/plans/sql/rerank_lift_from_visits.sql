-- Per UTC day of the search: mean NDCG@10 of the listed and the re-ranked order,
-- judged by listed items that the user visited within 24 hours.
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
),
ranked AS (
    SELECT request_id,
           list(item_id ORDER BY score::FLOAT DESC,
                CASE tier WHEN 'stored' THEN 0 WHEN 'computed' THEN 1 ELSE 2 END,
                CASE WHEN tier = 'stored' THEN item_id ELSE position END,
                position) AS ranked_items
    FROM resolved GROUP BY request_id
),
parsed AS (
    SELECT key, time, unix_time, type,
           CASE WHEN regexp_full_match("user", '[+-]?[0-9]+') THEN TRY_CAST("user" AS INTEGER) END AS uid,
           coalesce(CASE WHEN regexp_full_match(entity_2, '[+-]?[0-9]+') THEN TRY_CAST(entity_2 AS INTEGER) END,
                    CASE WHEN regexp_full_match(entity, '[+-]?[0-9]+') THEN TRY_CAST(entity AS INTEGER) END) AS iid,
           coalesce(regexp_matches("user", '[^\x00-\x20]'), false) AS user_ok,
           coalesce(regexp_matches(entity, '[^\x00-\x20]'), false) AS entity_ok
    FROM access_log
),
visits AS (
    SELECT DISTINCT uid AS user_id, iid AS item_id, make_timestamp(unix_time * 1000) AS at
    FROM parsed WHERE user_ok AND entity_ok AND uid IS NOT NULL AND iid IS NOT NULL AND unix_time IS NOT NULL
),
places AS (
    SELECT request_id, 'listed' AS kind, unnest(items) AS item_id, unnest(generate_series(1, len(items))) AS place FROM req
    UNION ALL
    SELECT request_id, 'reranked', unnest(ranked_items), unnest(generate_series(1, len(ranked_items))) FROM ranked
),
firsts AS (SELECT request_id, kind, item_id, min(place) AS place FROM places GROUP BY ALL),
closed AS (SELECT *, row_number() OVER (PARTITION BY request_id, kind ORDER BY place) AS p FROM firsts),
hits AS (
    SELECT c.request_id, c.kind, c.p, CAST(r.requested_at AS DATE) AS day
    FROM closed c JOIN req r ON r.request_id = c.request_id
    WHERE EXISTS (SELECT 1 FROM visits v WHERE v.user_id = r.user_id AND v.item_id = c.item_id
                  AND v.at > r.requested_at AND v.at <= r.requested_at + INTERVAL 24 HOUR)
),
rated AS (
    SELECT request_id, kind, day,
           sum(CASE WHEN p <= 10 THEN 1 / log2(p + 1) ELSE 0 END)
           / list_sum(list_transform(generate_series(1, least(count(*), 10)), lambda n: 1 / log2(n + 1))) AS ndcg
    FROM hits GROUP BY ALL
)
SELECT day, count(DISTINCT request_id) AS requests,
       avg(ndcg) FILTER (WHERE kind = 'listed') AS listed_ndcg,
       avg(ndcg) FILTER (WHERE kind = 'reranked') AS reranked_ndcg
FROM rated GROUP BY day
