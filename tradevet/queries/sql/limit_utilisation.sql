WITH signed AS (
    SELECT counterparty_id, status,
        CASE buy_sell WHEN 'BUY' THEN amount_eur WHEN 'SELL' THEN -amount_eur END AS eur
    FROM (${valued}) WHERE status = 'ACTIVE'
)
SELECT counterparty_id, credit_limit_eur, coalesce(sum(eur), 0) AS net_exposure_eur,
    count(status) - count(eur) AS unpriced_trades,
    if(credit_limit_eur > 0, net_exposure_eur / credit_limit_eur, NULL)::DOUBLE AS utilisation,
    coalesce(net_exposure_eur > credit_limit_eur, false) AS is_breach
FROM counterparty_limits LEFT JOIN signed USING (counterparty_id)
GROUP BY counterparty_id, credit_limit_eur
