-- Trailing two-day fraud rate per customer: the mean of the non-null labels in the frame.
SELECT TRANSACTION_ID, CUSTOMER_ID AS key_value, TX_DATETIME, CAST(172800 AS BIGINT) AS n_seconds,
       CAST(SUM(TX_FRAUD) OVER w AS DOUBLE) / NULLIF(COUNT(TX_FRAUD) OVER w, 0) AS avg_value
FROM (SELECT *, epoch_us(TX_DATETIME) // 1000000 AS s FROM card_tx)
WINDOW w AS (PARTITION BY CUSTOMER_ID ORDER BY s RANGE BETWEEN 172800 PRECEDING AND CURRENT ROW)
