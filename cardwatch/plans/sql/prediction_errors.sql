-- True when a message has no reply, or its reply's score is null or NaN.
SELECT m.message_id, (r.message_id IS NULL OR r.score IS NULL OR isnan(r.score)) AS prediction_error
FROM tx_messages m
LEFT JOIN (SELECT DISTINCT message_id, score FROM scorer_replies) r USING (message_id)
