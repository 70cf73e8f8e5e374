SELECT *, 'NULL_MANDATORY_FIELD' AS failure_type FROM (${incomplete_bookings})
