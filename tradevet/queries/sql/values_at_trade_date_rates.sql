WITH priced AS (
    SELECT trade_id, trade_date, notional_currency, rate_date, amount,
        if(notional_currency = 'EUR', 1, eur_rate)::DECIMAL(12, 6) AS eur_rate
    FROM (${trades})
    LEFT JOIN (FROM fx_rates WHERE eur_rate > 0 AND currency <> 'EUR') AS usable
        ON currency = notional_currency AND rate_date <= trade_date
    QUALIFY row_number() OVER (
        PARTITION BY trade_id ORDER BY rate_date DESC, usable.eur_rate DESC) = 1
)
SELECT * EXCLUDE (amount), round(amount::DECIMAL(26, 2) * eur_rate, 2)::DECIMAL(38, 2) AS amount_eur
FROM priced
