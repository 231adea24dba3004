-- Visits that do not count, with the first reason that applies.
WITH parsed AS (
    SELECT key, time, "user", entity, entity_2,
           CASE WHEN regexp_full_match("user", '[+-]?[0-9]+') THEN TRY_CAST("user" AS INTEGER) END AS uid,
           coalesce(CASE WHEN regexp_full_match(entity_2, '[+-]?[0-9]+') THEN TRY_CAST(entity_2 AS INTEGER) END,
                    CASE WHEN regexp_full_match(entity, '[+-]?[0-9]+') THEN TRY_CAST(entity AS INTEGER) END) AS iid,
           coalesce(regexp_matches("user", '[^\x00-\x20]'), false) AS user_ok,
           coalesce(regexp_matches(entity, '[^\x00-\x20]'), false) AS entity_ok
    FROM access_log
)
SELECT DISTINCT key, time, "user", entity, entity_2,
       CASE WHEN NOT user_ok THEN 'blank_user'
            WHEN NOT entity_ok THEN 'blank_entity'
            WHEN uid IS NULL THEN 'bad_user'
            ELSE 'bad_entity' END AS reason
FROM parsed
WHERE NOT (user_ok AND entity_ok AND uid IS NOT NULL AND iid IS NOT NULL)
