WITH ours AS (
    SELECT counterparty_id, notional_currency AS currency, sum(amount_eur) AS eur,
        count(*) AS trades, count(amount_eur) AS priced
    FROM (${valued}) WHERE status = 'ACTIVE' GROUP BY ALL
), theirs AS (
    SELECT counterparty_id, currency, sum(net_notional_eur) AS eur,
        coalesce(sum(active_trade_count), 0)::BIGINT AS trades
    FROM (${snapshot}) GROUP BY ALL
)
SELECT coalesce(ours.counterparty_id, theirs.counterparty_id) AS counterparty_id,
    coalesce(ours.currency, theirs.currency) AS currency,
    coalesce(ours.eur, 0) AS trade_eur, coalesce(theirs.eur, 0) AS position_eur,
    coalesce(ours.trades, 0) AS trade_count, coalesce(theirs.trades, 0) AS position_count,
    CASE
        WHEN theirs.trades IS NULL THEN 'NO_POSITION'
        WHEN ours.trades IS NULL THEN 'NO_TRADES'
        WHEN trade_count <> position_count THEN 'COUNT_BREAK'
        WHEN priced < trade_count THEN 'UNPRICED'
        WHEN abs(trade_eur - position_eur) * 10000 > abs(position_eur) THEN 'AMOUNT_BREAK'
        ELSE 'MATCHED'
    END AS outcome
FROM ours FULL JOIN theirs ON ours.counterparty_id IS NOT DISTINCT FROM theirs.counterparty_id
    AND ours.currency IS NOT DISTINCT FROM theirs.currency
