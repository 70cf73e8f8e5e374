SELECT counterparty_id, count(*) AS active_trades, coalesce(sum(amount), 0) AS total_exposure_eur,
    credit_limit_eur,
    if(total_exposure_eur <= credit_limit_eur, 0, total_exposure_eur - credit_limit_eur)
        AS breach_amount_eur
FROM (${active}) LEFT JOIN counterparty_limits USING (counterparty_id)
WHERE counterparty_id IS NOT NULL
GROUP BY counterparty_id, credit_limit_eur
