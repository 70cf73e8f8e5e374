SELECT trade_repository_ref, count(*) AS trades,
    count(*) FILTER (status = 'ACTIVE') AS active_trades,
    count(DISTINCT counterparty_id) AS counterparties, min(trade_id) AS first_trade_id
FROM (${trades}) WHERE trade_repository_ref <> '' GROUP BY ALL HAVING count(*) > 1
