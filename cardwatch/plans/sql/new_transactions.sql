-- New-period records typed to the nine-column transaction schema, source_file dropped.
SELECT TRANSACTION_ID, TX_DATETIME, CUSTOMER_ID, TERMINAL_ID, TX_AMOUNT, TX_TIME_SECONDS, TX_TIME_DAYS,
       TX_FRAUD, TX_FRAUD_SCENARIO
FROM card_tx_new
