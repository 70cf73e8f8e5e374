SELECT trade_id, counterparty_id FROM (${checked_bookings}) WHERE v3
