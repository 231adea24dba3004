-- Per fold (md5 of '0:user:item' mod 3): users with held-out ratings and their mean NDCG@2, threshold 10.
WITH parsed AS (
    SELECT key, time, "user", entity, entity_2,
           CASE WHEN regexp_full_match("user", '[+-]?[0-9]+') THEN TRY_CAST("user" AS INTEGER) END AS uid,
           coalesce(CASE WHEN regexp_full_match(entity_2, '[+-]?[0-9]+') THEN TRY_CAST(entity_2 AS INTEGER) END,
                    CASE WHEN regexp_full_match(entity, '[+-]?[0-9]+') THEN TRY_CAST(entity AS INTEGER) END) AS iid,
           coalesce(regexp_matches("user", '[^\x00-\x20]'), false) AS user_ok,
           coalesce(regexp_matches(entity, '[^\x00-\x20]'), false) AS entity_ok
    FROM access_log
),
visits AS (
    SELECT DISTINCT key, time, uid AS user_id, iid AS item_id
    FROM parsed
    WHERE user_ok AND entity_ok AND uid IS NOT NULL AND iid IS NOT NULL
),
ratings AS (
    SELECT user_id, item_id, count(*)::DOUBLE AS rating FROM visits GROUP BY user_id, item_id
),
users AS (SELECT DISTINCT user_id FROM ratings),
items AS (SELECT DISTINCT item_id FROM ratings),
cand AS (
    SELECT u.user_id, i.item_id, coalesce(CASE WHEN len(uf.features) > 0 AND len(itf.features) > 0 AND len(uf.features) = len(itf.features) THEN coalesce(nullif(list_reduce(list_transform(list_zip(uf.features, itf.features), lambda x: x[1] * x[2]), lambda acc, x: acc + x, 0.0::DOUBLE), 'NaN'::DOUBLE), 0.0) END, 0.0) AS score
    FROM users u CROSS JOIN items i
    LEFT JOIN user_factors uf ON uf.user_id = u.user_id
    LEFT JOIN item_factors itf ON itf.item_id = i.item_id
),
recs AS (
    SELECT user_id, item_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS position
    FROM cand QUALIFY position <= 2
)
,
folded AS (SELECT *, (('0x' || substr(md5('0:' || user_id || ':' || item_id), 1, 8))::BIGINT % 3)::INTEGER AS fold FROM ratings),
per_user AS (
    SELECT e.fold, e.user_id,
           count(*) FILTER (WHERE e.rating >= 10.0) AS relevant,
           coalesce(sum(1.0 / log2(r.position + 1)) FILTER (WHERE e.rating >= 10.0 AND r.position IS NOT NULL), 0.0) AS dcg
    FROM folded e LEFT JOIN recs r ON r.user_id = e.user_id AND r.item_id = e.item_id
    GROUP BY ALL
),
scored AS (
    SELECT *, CASE WHEN relevant = 0 THEN 0.0
                   ELSE dcg / list_sum(list_transform(range(1, least(relevant, 2) + 1), lambda p: 1.0 / log2(p + 1)))
              END AS ndcg
    FROM per_user
)
SELECT fold, count(*) AS users, avg(ndcg) AS ndcg FROM scored GROUP BY fold
