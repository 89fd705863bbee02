-- New transactions of more than twice their customer's mean amount over the trailing 30 days.
SELECT TRANSACTION_ID, TX_DATETIME, CUSTOMER_ID, TX_AMOUNT, CAST(total AS DOUBLE) / n / 100 AS avg_amount_30d
FROM (
  SELECT *, SUM(cents) OVER w AS total, COUNT(cents) OVER w AS n
  FROM (SELECT *, epoch_us(TX_DATETIME) // 1000000 AS s, CAST(round(TX_AMOUNT * 100) AS BIGINT) AS cents
        FROM (SELECT *, TRUE AS is_new FROM card_tx_new UNION ALL SELECT *, FALSE AS is_new FROM card_tx))
  WINDOW w AS (PARTITION BY CUSTOMER_ID ORDER BY s RANGE BETWEEN 2592000 PRECEDING AND CURRENT ROW)
)
WHERE is_new AND cents * n > 2 * total AND CUSTOMER_ID IS NOT NULL AND TX_DATETIME IS NOT NULL
