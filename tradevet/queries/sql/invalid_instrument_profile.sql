SELECT trade_id, raw.instrument_type, count(*) OVER () AS finding_count
FROM (${checked_bookings}) WHERE v2
