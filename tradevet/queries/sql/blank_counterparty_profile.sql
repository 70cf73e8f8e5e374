SELECT trade_id, counterparty_id, count(*) OVER () AS finding_count
FROM raw_transactions WHERE coalesce(counterparty_id, '') = ''
