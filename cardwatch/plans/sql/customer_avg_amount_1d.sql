-- Each transaction's customer mean amount over the trailing 1 day(s): a RANGE frame over whole
-- epoch seconds, closed at both ends, averaged exactly over integer cents.
SELECT TRANSACTION_ID, CUSTOMER_ID, TX_DATETIME,
       CAST(SUM(cents) OVER w AS DOUBLE) / NULLIF(COUNT(cents) OVER w, 0) / 100 AS CUSTOMER_ID_AVG_AMOUNT_1DAY_WINDOW
FROM (SELECT *, epoch_us(TX_DATETIME) // 1000000 AS s, CAST(round(TX_AMOUNT * 100) AS BIGINT) AS cents FROM card_tx)
WINDOW w AS (PARTITION BY CUSTOMER_ID ORDER BY s RANGE BETWEEN 86400 PRECEDING AND CURRENT ROW)
