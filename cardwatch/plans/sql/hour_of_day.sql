-- UTC hour of each history transaction.
SELECT TRANSACTION_ID, TX_DATETIME, (epoch_us(TX_DATETIME) // 1000000) % 86400 // 3600 AS hour FROM card_tx
