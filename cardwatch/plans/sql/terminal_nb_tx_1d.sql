-- Each transaction's terminal transaction count over the trailing 1 day(s).
SELECT TRANSACTION_ID, TERMINAL_ID, TX_DATETIME, COUNT(*) OVER w AS TERMINAL_ID_NB_TX_1DAY_WINDOW
FROM (SELECT *, epoch_us(TX_DATETIME) // 1000000 AS s FROM card_tx)
WINDOW w AS (PARTITION BY TERMINAL_ID ORDER BY s RANGE BETWEEN 86400 PRECEDING AND CURRENT ROW)
