SELECT unnest(${failed_rules}) AS rule_id, trade_id, raw.source_system, received_at
FROM (${checked_bookings})
