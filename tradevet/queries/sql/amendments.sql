WITH numbered AS (
    SELECT trade_id, booking_timestamp,
        (count(*) OVER (PARTITION BY trade_id) + 1
            - row_number() OVER (PARTITION BY trade_id ORDER BY ${preference}))::INTEGER
                AS booking_no,
        * EXCLUDE (trade_id, booking_timestamp)
    FROM (SELECT DISTINCT * FROM (${standardised_bookings}) WHERE trade_id <> '')
), cells AS (
    FROM (
        SELECT trade_id, booking_timestamp, booking_no,
            COLUMNS(* EXCLUDE (trade_id, booking_timestamp, booking_no))::TEXT
        FROM numbered
    ) UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS(* EXCLUDE (trade_id, booking_timestamp, booking_no)))
    )
)
SELECT later.trade_id, later.booking_no, later.column_name, later.booking_timestamp,
    earlier.value AS old_value, later.value AS new_value
FROM cells AS later
JOIN cells AS earlier ON earlier.trade_id = later.trade_id
    AND earlier.column_name = later.column_name AND earlier.booking_no = later.booking_no - 1
WHERE earlier.value IS DISTINCT FROM later.value
