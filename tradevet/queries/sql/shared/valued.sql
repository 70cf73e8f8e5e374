SELECT trades.*,
    if(notional_currency = 'EUR', 1, current.eur_rate)::DECIMAL(12, 6) AS rate,
    round(amount::DECIMAL(26, 2) * rate, 2)::DECIMAL(38, 2) AS amount_eur
FROM (${trades}) AS trades
LEFT JOIN (
    SELECT * FROM fx_rates WHERE eur_rate > 0
    QUALIFY row_number() OVER (PARTITION BY currency ORDER BY rate_date DESC, eur_rate DESC) = 1
) AS current ON current.currency = notional_currency
