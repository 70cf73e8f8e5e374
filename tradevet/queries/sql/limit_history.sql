WITH counting AS (
    SELECT * FROM (FROM counterparty_limits UNION ALL BY NAME FROM limit_updates)
    WHERE approved_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY counterparty_id, approved_date ORDER BY update_id DESC NULLS LAST) = 1
)
SELECT counterparty_id, approved_date AS valid_from,
    lead(approved_date) OVER (PARTITION BY counterparty_id ORDER BY approved_date) AS valid_to,
    credit_limit_eur, credit_rating
FROM counting QUALIFY is_revoked IS NOT true
