SELECT ${trade_columns} FROM (${bookings}) WHERE instrument_type IN ${permitted}
