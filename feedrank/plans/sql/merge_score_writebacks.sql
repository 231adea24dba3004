-- Stored scores after the latest write of each pair (greatest score on ties) replaces them.
WITH latest AS (
    SELECT user_id, item_id, score FROM (
        SELECT user_id, item_id, score,
               row_number() OVER (PARTITION BY user_id, item_id ORDER BY written_at DESC, score DESC) AS rn
        FROM score_writebacks
    ) WHERE rn = 1
)
SELECT user_id, item_id, score FROM stored_scores s
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.user_id = s.user_id AND l.item_id = s.item_id)
UNION ALL
SELECT user_id, item_id, score FROM latest
