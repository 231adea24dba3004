-- Rating lines whose whole text matches user::item::rating and whose fields convert.
-- Java's '.' excludes line terminators, spelled out here for RE2.
WITH m AS (
    SELECT value,
           regexp_full_match(value, '([0-9]+)::([0-9]+)::([0-9]*[^\n\r\x{85}\x{2028}\x{2029}][0-9]+)') AS ok,
           TRY_CAST(regexp_extract(value, '^([0-9]+)::', 1) AS INTEGER) AS user_id,
           TRY_CAST(regexp_extract(value, '^[0-9]+::([0-9]+)::', 1) AS INTEGER) AS item_id,
           TRY_CAST(regexp_extract(value, '^[0-9]+::[0-9]+::(.*)$', 1) AS DOUBLE) AS rating
    FROM log_lines
)
SELECT user_id, item_id, rating FROM m
WHERE ok AND user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
