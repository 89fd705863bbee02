-- The transactions table after loading the history upload data files: nine typed columns, repeats kept.
SELECT TRANSACTION_ID, TX_DATETIME, CUSTOMER_ID, TERMINAL_ID, TX_AMOUNT, TX_TIME_SECONDS, TX_TIME_DAYS,
       TX_FRAUD, TX_FRAUD_SCENARIO
FROM card_tx
WHERE source_file IN (
  SELECT path FROM landed_files
  WHERE regexp_full_match(path, 'raw/transactions/[^/]*/upload-[^/]*/[^/]*\.pkl')
)
