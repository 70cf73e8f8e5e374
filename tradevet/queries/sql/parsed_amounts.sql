SELECT raw.trade_id, raw.notional_amount, amount, flag FROM (${bookings})
