SELECT trade_id, bare.instrument_type FROM (${checked_bookings}) WHERE v2
