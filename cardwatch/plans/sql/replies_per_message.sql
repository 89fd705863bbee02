-- The scoring endpoint's answer for every message (copies of a reply count once); no reply gives nulls.
SELECT m.message_id, r.status, r.score
FROM tx_messages m
LEFT JOIN (SELECT DISTINCT message_id, status, score FROM scorer_replies) r USING (message_id)
