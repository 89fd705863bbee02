-- The 23-column feature table of card_tx: calendar flags in UTC and trailing
-- 1/7/30-day customer (mean amount, count) and terminal (fraud rate, count) frames.
-- Frames are RANGE frames over whole epoch seconds, closed at both ends.
-- Means are taken over integer cents so that the result is exact.
WITH t AS (
  SELECT TRANSACTION_ID, TX_DATETIME, CUSTOMER_ID, TERMINAL_ID, TX_AMOUNT, TX_TIME_SECONDS,
         TX_TIME_DAYS, TX_FRAUD, TX_FRAUD_SCENARIO,
         epoch_us(TX_DATETIME) // 1000000 AS s,
         CAST(round(TX_AMOUNT * 100) AS BIGINT) AS cents
  FROM card_tx
)
SELECT
    TRANSACTION_ID, TX_DATETIME, CUSTOMER_ID, TERMINAL_ID, TX_AMOUNT, TX_TIME_SECONDS,
    TX_TIME_DAYS, TX_FRAUD, TX_FRAUD_SCENARIO,
    CAST(CASE WHEN s % 86400 // 3600 <= 6 THEN 1 ELSE 0 END AS BIGINT) AS TX_DURING_NIGHT,
    CAST(CASE WHEN (s // 86400 + 4) % 7 + 1 IN (1, 7) THEN 1 ELSE 0 END AS BIGINT) AS TX_DURING_WEEKEND,
    CAST(SUM(cents) OVER c1 AS DOUBLE) / NULLIF(COUNT(cents) OVER c1, 0) / 100 AS CUSTOMER_ID_AVG_AMOUNT_1DAY_WINDOW,
    COUNT(*) OVER c1 AS CUSTOMER_ID_NB_TX_1DAY_WINDOW,
    CAST(SUM(cents) OVER c7 AS DOUBLE) / NULLIF(COUNT(cents) OVER c7, 0) / 100 AS CUSTOMER_ID_AVG_AMOUNT_7DAY_WINDOW,
    COUNT(*) OVER c7 AS CUSTOMER_ID_NB_TX_7DAY_WINDOW,
    CAST(SUM(cents) OVER c30 AS DOUBLE) / NULLIF(COUNT(cents) OVER c30, 0) / 100 AS CUSTOMER_ID_AVG_AMOUNT_30DAY_WINDOW,
    COUNT(*) OVER c30 AS CUSTOMER_ID_NB_TX_30DAY_WINDOW,
    CAST(SUM(TX_FRAUD) OVER t1 AS DOUBLE) / NULLIF(COUNT(TX_FRAUD) OVER t1, 0) AS TERMINAL_ID_RISK_1DAY_WINDOW,
    COUNT(*) OVER t1 AS TERMINAL_ID_NB_TX_1DAY_WINDOW,
    CAST(SUM(TX_FRAUD) OVER t7 AS DOUBLE) / NULLIF(COUNT(TX_FRAUD) OVER t7, 0) AS TERMINAL_ID_RISK_7DAY_WINDOW,
    COUNT(*) OVER t7 AS TERMINAL_ID_NB_TX_7DAY_WINDOW,
    CAST(SUM(TX_FRAUD) OVER t30 AS DOUBLE) / NULLIF(COUNT(TX_FRAUD) OVER t30, 0) AS TERMINAL_ID_RISK_30DAY_WINDOW,
    COUNT(*) OVER t30 AS TERMINAL_ID_NB_TX_30DAY_WINDOW
FROM t
WINDOW
    c1 AS (PARTITION BY CUSTOMER_ID ORDER BY s RANGE BETWEEN 86400 PRECEDING AND CURRENT ROW),
    c7 AS (PARTITION BY CUSTOMER_ID ORDER BY s RANGE BETWEEN 604800 PRECEDING AND CURRENT ROW),
    c30 AS (PARTITION BY CUSTOMER_ID ORDER BY s RANGE BETWEEN 2592000 PRECEDING AND CURRENT ROW),
    t1 AS (PARTITION BY TERMINAL_ID ORDER BY s RANGE BETWEEN 86400 PRECEDING AND CURRENT ROW),
    t7 AS (PARTITION BY TERMINAL_ID ORDER BY s RANGE BETWEEN 604800 PRECEDING AND CURRENT ROW),
    t30 AS (PARTITION BY TERMINAL_ID ORDER BY s RANGE BETWEEN 2592000 PRECEDING AND CURRENT ROW)
