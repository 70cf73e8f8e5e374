WITH ranked AS (
    SELECT *, count(*) OVER peers AS peer_count,
        row_number() OVER (peers ORDER BY amount) = (peer_count + 1) // 2 AS is_middle
    FROM (${trades})
    WHERE amount > 0 AND counterparty_id IS NOT NULL AND notional_currency IS NOT NULL
    WINDOW peers AS (PARTITION BY counterparty_id, instrument_type, notional_currency)
)
SELECT trade_id, counterparty_id, amount, peer_count,
    max(amount) FILTER (is_middle)
        OVER (PARTITION BY counterparty_id, instrument_type, notional_currency) AS peer_median,
    CASE WHEN amount > peer_median * 20 THEN 'HIGH' WHEN amount * 20 < peer_median THEN 'LOW' END
        AS direction
FROM ranked WHERE peer_count >= 10 QUALIFY direction IS NOT NULL
