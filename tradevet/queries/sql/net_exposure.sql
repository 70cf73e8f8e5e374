SELECT counterparty_id, notional_currency,
    coalesce(sum(amount) FILTER (buy_sell = 'BUY'), 0) AS bought,
    coalesce(sum(amount) FILTER (buy_sell = 'SELL'), 0) AS sold, bought - sold AS net,
    count(*) FILTER (coalesce(buy_sell, '') NOT IN ('BUY', 'SELL')) AS undirected_trades
FROM (${active}) WHERE counterparty_id IS NOT NULL
GROUP BY counterparty_id, notional_currency
