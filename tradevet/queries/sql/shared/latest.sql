SELECT *, count(*) OVER (PARTITION BY trade_id) AS bookings_seen
FROM (${bookings})
QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY ${preference}) = 1
