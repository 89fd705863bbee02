-- Replies with a usable score, classed fraud at score >= 0.5, else normal; copies kept.
SELECT message_id, score, CASE WHEN score >= 0.5 THEN 'fraud' ELSE 'normal' END AS class
FROM scorer_replies
WHERE score IS NOT NULL AND NOT isnan(score)
