SELECT trade_id FROM (${checked_bookings}) WHERE v1
