SELECT transaction_key, trade_id, booking_timestamp FROM (${keyed_trades})
