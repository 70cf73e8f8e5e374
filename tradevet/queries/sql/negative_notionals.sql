SELECT trade_id, amount AS notional_amount, 'NEGATIVE_NOTIONAL' AS failure_type
FROM (${checked_bookings}) WHERE v6
