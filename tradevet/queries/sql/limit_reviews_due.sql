WITH versions AS (
    SELECT *,
        lag(credit_rating) OVER (PARTITION BY counterparty_id ORDER BY valid_from)
            AS previous_rating,
        string_split('AAA AA+ AA AA- A+ A A- BBB+ BBB BBB- BB+ BB B', ' ') AS scale
    FROM (${limit_history})
)
SELECT counterparty_id, (DATE '2026-06-30' - valid_from)::INTEGER AS age_days, credit_rating,
    previous_rating, age_days > 365 AS is_stale,
    coalesce(list_position(scale, credit_rating) > list_position(scale, previous_rating), false)
        AS is_downgraded,
    coalesce(total_exposure_eur, 0) AS total_exposure_eur
FROM versions LEFT JOIN (${counterparty_exposure}) USING (counterparty_id)
WHERE age_days >= 0 AND coalesce(valid_to > DATE '2026-06-30', true) AND (is_stale OR is_downgraded)
