SELECT trade_id, raw.trade_date, raw.instrument_type FROM (${checked_bookings}) WHERE v13
