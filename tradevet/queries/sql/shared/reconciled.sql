SELECT coalesce(ours.counterparty_id, theirs.counterparty_id) AS counterparty_id,
    coalesce(ours.exposure, 0) AS trade_exposure, coalesce(theirs.exposure, 0) AS position_exposure,
    coalesce(ours.trades, 0) AS trade_count, coalesce(theirs.trades, 0)::BIGINT AS position_count
FROM (
    SELECT counterparty_id, sum(amount) AS exposure, count(*) AS trades
    FROM (${active}) GROUP BY ALL
) AS ours
FULL JOIN (
    SELECT counterparty_id, sum(net_notional_eur) AS exposure, sum(active_trade_count) AS trades
    FROM (${snapshot}) GROUP BY ALL
) AS theirs ON ours.counterparty_id IS NOT DISTINCT FROM theirs.counterparty_id
