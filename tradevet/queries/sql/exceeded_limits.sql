SELECT counterparty_id, counterparty_name, coalesce(sum(amount), 0) AS total_exposure_eur,
    credit_limit_eur, total_exposure_eur - credit_limit_eur AS breach_amount_eur
FROM (${checked_bookings}) JOIN counterparty_limits USING (counterparty_id)
WHERE status = 'ACTIVE'
GROUP BY counterparty_id, counterparty_name, credit_limit_eur
HAVING total_exposure_eur > credit_limit_eur
