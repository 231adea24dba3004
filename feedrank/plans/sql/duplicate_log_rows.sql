-- (key, time) values delivered more than once.
SELECT key, time, count(*) AS copies FROM access_log GROUP BY key, time HAVING count(*) > 1
