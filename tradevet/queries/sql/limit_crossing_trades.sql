SELECT trade_id, counterparty_id, booking_timestamp,
    sum(coalesce(amount, 0)) OVER so_far - coalesce(amount, 0) AS exposure_before,
    sum(coalesce(amount, 0)) OVER so_far AS exposure_after, credit_limit_eur
FROM (${active}) JOIN counterparty_limits USING (counterparty_id)
WINDOW so_far AS (
    PARTITION BY counterparty_id ORDER BY booking_timestamp NULLS FIRST, trade_id NULLS FIRST)
QUALIFY exposure_before <= credit_limit_eur AND exposure_after > credit_limit_eur
