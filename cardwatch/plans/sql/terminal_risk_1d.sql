-- Each transaction's terminal fraud rate over the trailing 1 day(s), its own label included.
SELECT TRANSACTION_ID, TERMINAL_ID, TX_DATETIME,
       CAST(SUM(TX_FRAUD) OVER w AS DOUBLE) / NULLIF(COUNT(TX_FRAUD) OVER w, 0) AS TERMINAL_ID_RISK_1DAY_WINDOW
FROM (SELECT *, epoch_us(TX_DATETIME) // 1000000 AS s FROM card_tx)
WINDOW w AS (PARTITION BY TERMINAL_ID ORDER BY s RANGE BETWEEN 86400 PRECEDING AND CURRENT ROW)
