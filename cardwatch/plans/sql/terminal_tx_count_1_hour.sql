-- Trailing one-hour transaction count per terminal.
SELECT TRANSACTION_ID, TERMINAL_ID AS key_value, TX_DATETIME, CAST(3600 AS BIGINT) AS n_seconds,
       COUNT(*) OVER w AS nb_tx
FROM (SELECT *, epoch_us(TX_DATETIME) // 1000000 AS s FROM card_tx)
WINDOW w AS (PARTITION BY TERMINAL_ID ORDER BY s RANGE BETWEEN 3600 PRECEDING AND CURRENT ROW)
