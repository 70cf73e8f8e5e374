WITH raw_transactions AS (${as_csv}), labelled AS (
    SELECT coalesce(trade_date::TEXT, 'UNKNOWN')[:7] AS month, instrument_class AS class,
        coalesce(region, 'UNKNOWN') AS area, amount, counterparty_key
    FROM (${star})
)
SELECT coalesce(month, 'ALL') AS trade_month, coalesce(class, 'ALL') AS instrument_class,
    coalesce(area, 'ALL') AS region, count(*) AS trades, coalesce(sum(amount), 0) AS notional_total,
    count(DISTINCT nullif(counterparty_key, 0)) AS counterparties,
    count(*) FILTER (counterparty_key = 0) AS unmatched_trades
FROM labelled GROUP BY CUBE (month, class, area) HAVING count(*) > 0
