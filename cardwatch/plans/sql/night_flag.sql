-- 1 for transactions made 00:00:00-06:59:59 UTC, else 0 (null times included).
SELECT TRANSACTION_ID, TX_DATETIME,
       CAST(CASE WHEN (epoch_us(TX_DATETIME) // 1000000) % 86400 // 3600 <= 6 THEN 1 ELSE 0 END AS BIGINT) AS TX_DURING_NIGHT
FROM card_tx
