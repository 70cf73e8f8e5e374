SELECT counterparty_id,
    CASE
        WHEN days IS NULL THEN 'UNKNOWN' WHEN days < 0 THEN 'OVERDUE' WHEN days <= 30 THEN 'D0_30'
        WHEN days <= 90 THEN 'D31_90' WHEN days <= 365 THEN 'D91_365' ELSE 'OVER_365'
    END AS band,
    count(*) AS trades, count(*) - count(amount_eur) AS unpriced_trades,
    coalesce(sum(amount_eur), 0) AS gross_eur
FROM (SELECT *, maturity_date - DATE '2026-06-30' AS days FROM (${valued}))
WHERE status = 'ACTIVE' GROUP BY ALL
