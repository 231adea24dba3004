-- Implicit ratings: counting visits per (user, item), copies counted once.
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
)
SELECT user_id, item_id, rating FROM ratings
