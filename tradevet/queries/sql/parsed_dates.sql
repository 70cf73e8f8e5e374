SELECT raw.trade_id, trade_date, value_date, maturity_date FROM (${bookings})
