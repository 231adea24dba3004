-- Per kind: rated ids, and how many have a factor row, a usable vector, a
-- vector of length 100, or no row at all.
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
u AS (
    SELECT r.user_id AS id, f.user_id IS NOT NULL AS has_row,
           coalesce(len(f.features) > 0, false) AS usable, coalesce(len(f.features) = 100, false) AS full_len
    FROM (SELECT DISTINCT user_id FROM ratings) r LEFT JOIN user_factors f ON f.user_id = r.user_id
),
i AS (
    SELECT r.item_id AS id, f.item_id IS NOT NULL AS has_row,
           coalesce(len(f.features) > 0, false) AS usable, coalesce(len(f.features) = 100, false) AS full_len
    FROM (SELECT DISTINCT item_id FROM ratings) r LEFT JOIN item_factors f ON f.item_id = r.item_id
)
SELECT 'user' AS kind, count(*) AS rated, count(*) FILTER (WHERE has_row) AS with_factors,
       count(*) FILTER (WHERE usable) AS usable, count(*) FILTER (WHERE full_len) AS production_length,
       count(*) FILTER (WHERE NOT has_row) AS missing
FROM u
UNION ALL
SELECT 'item', count(*), count(*) FILTER (WHERE has_row), count(*) FILTER (WHERE usable),
       count(*) FILTER (WHERE full_len), count(*) FILTER (WHERE NOT has_row)
FROM i
