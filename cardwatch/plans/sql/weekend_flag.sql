-- 1 for transactions made on a UTC Saturday or Sunday, else 0 (null times included).
SELECT TRANSACTION_ID, TX_DATETIME,
       CAST(CASE WHEN ((epoch_us(TX_DATETIME) // 1000000) // 86400 + 4) % 7 + 1 IN (1, 7) THEN 1 ELSE 0 END AS BIGINT) AS TX_DURING_WEEKEND
FROM card_tx
