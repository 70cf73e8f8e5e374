SELECT ${trade_columns} FROM (${bookings})
