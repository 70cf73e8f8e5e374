SELECT trade_id, trade_date, instrument_type, 'MISSING_EMIR_REFERENCE' AS failure_type
FROM raw_transactions WHERE status = 'ACTIVE' AND coalesce(trade_repository_ref, '') = ''
