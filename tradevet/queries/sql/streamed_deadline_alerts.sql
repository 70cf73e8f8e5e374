SELECT trade_id, min(received_at) FILTER (status = 'ACTIVE') AS active_at,
    active_at + INTERVAL 24 HOUR AS deadline,
    min(received_at) FILTER (trade_repository_ref <> '') AS reported_at,
    if(reported_at IS NULL, 'MISSING', 'LATE') AS outcome
FROM (${bookings}) WHERE trade_id <> ''
GROUP BY trade_id
HAVING deadline < (SELECT max(received_at) FROM raw_transactions)
    AND coalesce(reported_at > deadline, true)
