-- Whole seconds since 1970-01-01 00:00:00 UTC, fractions dropped.
SELECT TRANSACTION_ID, TX_DATETIME, epoch_us(TX_DATETIME) // 1000000 AS epoch_seconds FROM card_tx
