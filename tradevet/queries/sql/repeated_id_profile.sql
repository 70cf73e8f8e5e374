SELECT DISTINCT *, (SELECT count(trade_id) FROM (${duplicate_ids})) AS finding_count
FROM (${duplicated_bookings})
