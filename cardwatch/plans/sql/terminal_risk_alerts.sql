-- Days on which a terminal's trailing one-day fraud rate reached a half over at least three transactions.
SELECT CAST(TX_DATETIME AS DATE) AS day, TERMINAL_ID, COUNT(*) AS n_alerts, MIN(TX_DATETIME) AS first_alert_at,
       MAX(risk) AS max_risk, MAX(n) AS max_count
FROM (
  SELECT *, CAST(SUM(TX_FRAUD) OVER w AS DOUBLE) / NULLIF(COUNT(TX_FRAUD) OVER w, 0) AS risk, COUNT(*) OVER w AS n
  FROM (SELECT *, epoch_us(TX_DATETIME) // 1000000 AS s FROM card_tx)
  WINDOW w AS (PARTITION BY TERMINAL_ID ORDER BY s RANGE BETWEEN 86400 PRECEDING AND CURRENT ROW)
)
WHERE risk >= 0.5 AND n >= 3 AND TERMINAL_ID IS NOT NULL AND TX_DATETIME IS NOT NULL
GROUP BY ALL
