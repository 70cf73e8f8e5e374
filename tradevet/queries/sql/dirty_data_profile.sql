SELECT 'DUPLICATE_ID' AS finding, trade_id, booking_timestamp AS shown_value, finding_count
FROM (${repeated_id_profile})
UNION ALL SELECT 'BLANK_COUNTERPARTY', * FROM (${blank_counterparty_profile})
UNION ALL SELECT 'INVALID_INSTRUMENT', * FROM (${invalid_instrument_profile})
