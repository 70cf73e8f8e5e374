SELECT row_number() OVER (ORDER BY booking_timestamp DESC NULLS LAST, trade_id DESC NULLS LAST)
    AS transaction_key, *
FROM (${trades})
