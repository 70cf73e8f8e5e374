SELECT trade_id, raw.notional_amount FROM (${checked_bookings}) WHERE v6
