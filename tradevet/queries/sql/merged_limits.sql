SELECT counterparty_id, counterparty_name, country, credit_limit_eur, credit_rating, approved_date,
    update_id
FROM (FROM counterparty_limits UNION ALL BY NAME FROM limit_updates)
QUALIFY is_revoked IS NOT true AND row_number() OVER (
    PARTITION BY counterparty_id
    ORDER BY approved_date DESC NULLS LAST, update_id DESC NULLS LAST) = 1
