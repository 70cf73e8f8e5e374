SELECT raw.trade_id, booking_timestamp FROM (${bookings})
