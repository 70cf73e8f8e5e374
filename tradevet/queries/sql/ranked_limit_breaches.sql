SELECT *, row_number() OVER (ORDER BY breach_amount_eur DESC, counterparty_id) AS breach_rank
FROM (${exceeded_limits})
WHERE counterparty_id IN (
    SELECT counterparty_id FROM (${checked_bookings}) WHERE status = 'ACTIVE' AND amount IS NOT NULL
)
