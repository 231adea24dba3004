-- Pairs whose writes at their latest instant hold more than one distinct score.
WITH newest AS (
    SELECT user_id, item_id, max(written_at) AS written_at FROM score_writebacks GROUP BY 1, 2
)
SELECT w.user_id, w.item_id, w.written_at, count(DISTINCT w.score) AS scores, min(w.score) AS low, max(w.score) AS high
FROM score_writebacks w JOIN newest n USING (user_id, item_id, written_at)
GROUP BY 1, 2, 3 HAVING count(DISTINCT w.score) > 1
