SELECT trade_id, trade_date, (DATE '2026-06-30' - trade_date)::INTEGER AS days_pending
FROM (${trades}) WHERE status = 'PENDING' AND days_pending > 30
