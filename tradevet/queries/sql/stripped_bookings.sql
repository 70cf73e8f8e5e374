SELECT nullif(COLUMNS(* EXCLUDE (received_at, raw)), 'nan') FROM (SELECT bare.* FROM (${bookings}))
