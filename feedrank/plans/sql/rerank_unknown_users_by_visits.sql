-- Search results of users without factors, ordered by what they visited before.
WITH parsed AS (
    SELECT unix_time,
           CASE WHEN regexp_full_match("user", '[+-]?[0-9]+') THEN TRY_CAST("user" AS INTEGER) END AS user_id,
           coalesce(CASE WHEN regexp_full_match(entity_2, '[+-]?[0-9]+') THEN TRY_CAST(entity_2 AS INTEGER) END,
                    CASE WHEN regexp_full_match(entity, '[+-]?[0-9]+') THEN TRY_CAST(entity AS INTEGER) END) AS item_id
    FROM access_log
    WHERE regexp_matches("user", '[^\x00-\x20]') AND regexp_matches(entity, '[^\x00-\x20]')
),
visits AS (SELECT * FROM parsed WHERE user_id IS NOT NULL AND item_id IS NOT NULL),
visited AS (SELECT DISTINCT user_id, item_id FROM visits),
visitors AS (SELECT item_id, count(*) AS n FROM visited GROUP BY item_id),
similar_items AS (
    SELECT s.a, s.b, s.shared::DOUBLE / (x.n + y.n - s.shared) AS similarity
    FROM (SELECT p.item_id AS a, q.item_id AS b, count(*) AS shared
          FROM visited p JOIN visited q ON p.user_id = q.user_id AND p.item_id <> q.item_id GROUP BY a, b) s
    JOIN visitors x ON x.item_id = s.a JOIN visitors y ON y.item_id = s.b
),
requests AS (
    SELECT DISTINCT ON (request_id) request_id, user_id, items, requested_at FROM rank_requests r
    WHERE NOT EXISTS (SELECT 1 FROM user_factors u WHERE u.user_id = r.user_id)
),
history AS (
    SELECT DISTINCT r.request_id, v.item_id
    FROM requests r JOIN visits v ON v.user_id = r.user_id AND v.unix_time * 1000 < epoch_us(r.requested_at)
),
positions AS (SELECT request_id, unnest(items) AS item_id, generate_subscripts(items, 1) AS position FROM requests),
close AS (
    SELECT p.request_id, p.position, p.item_id,
           coalesce(max(CASE WHEN h.item_id = p.item_id THEN 1.0::DOUBLE ELSE s.similarity END), 0) AS closeness
    FROM positions p LEFT JOIN history h ON h.request_id = p.request_id
    LEFT JOIN similar_items s ON s.a = p.item_id AND s.b = h.item_id
    GROUP BY ALL
),
ranked AS (SELECT request_id, list(item_id ORDER BY closeness DESC, position) AS ranked_items FROM close GROUP BY request_id)
SELECT r.request_id, r.user_id,
       (SELECT count(*) FROM history h WHERE h.request_id = r.request_id) AS history,
       coalesce(k.ranked_items, []) AS ranked_items
FROM requests r LEFT JOIN ranked k ON k.request_id = r.request_id
