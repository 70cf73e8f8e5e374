SELECT trade_id, if(len(${failed_rules}) > 0, 'QUARANTINED', 'PUBLISHED') AS destination,
    coalesce(array_to_string(${failed_rules}, ','), '') AS failed_rules, counterparty_id, status
FROM (${checked_trades})
