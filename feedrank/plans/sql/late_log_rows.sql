-- Visits whose client time is more than an hour before their ingest hour.
WITH hours AS (
    SELECT key, time, unix_time,
           CASE WHEN regexp_full_match(key::VARCHAR, '[0-9]{10}')
                THEN try_strptime(key::VARCHAR || '+0000', '%Y%m%d%H%z') END AS start
    FROM access_log
)
SELECT DISTINCT key, time, (epoch_ms(start) - unix_time) AS lateness_ms
FROM hours
WHERE start IS NOT NULL AND unix_time IS NOT NULL AND epoch_ms(start) - unix_time > 3600000
