SELECT trade_id, booking_timestamp
FROM raw_transactions QUALIFY count(*) OVER (PARTITION BY trade_id) > 1
