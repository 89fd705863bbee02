-- UTC weekday of each history transaction, 1 = Sunday ... 7 = Saturday (1970-01-01 was a Thursday).
SELECT TRANSACTION_ID, TX_DATETIME, ((epoch_us(TX_DATETIME) // 1000000) // 86400 + 4) % 7 + 1 AS day_of_week FROM card_tx
