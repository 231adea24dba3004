-- Distinct rating lines that do not parse, with their number of occurrences.
WITH m AS (
    SELECT value,
           regexp_full_match(value, '([0-9]+)::([0-9]+)::([0-9]*[^\n\r\x{85}\x{2028}\x{2029}][0-9]+)') AS ok,
           TRY_CAST(regexp_extract(value, '^([0-9]+)::', 1) AS INTEGER) AS user_id,
           TRY_CAST(regexp_extract(value, '^[0-9]+::([0-9]+)::', 1) AS INTEGER) AS item_id,
           TRY_CAST(regexp_extract(value, '^[0-9]+::[0-9]+::(.*)$', 1) AS DOUBLE) AS rating
    FROM log_lines
)
SELECT value, count(*) AS lines FROM m
WHERE NOT (coalesce(ok, false) AND user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL)
GROUP BY value
