SELECT trade_id, trade_date, value_date, maturity_date
FROM (${checked_bookings}) WHERE v4 OR v5
QUALIFY row_number() OVER (
    PARTITION BY trade_id
    ORDER BY v4 DESC, trade_date NULLS LAST, value_date NULLS LAST, maturity_date NULLS LAST) = 1
