SELECT ${trade_columns}, bookings_seen FROM (${trades})
