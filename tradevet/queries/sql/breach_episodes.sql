WITH outstanding AS (
    SELECT * FROM (${trades}) WHERE status IN ('ACTIVE', 'SETTLED') AND value_date < maturity_date
), days_above AS (
    SELECT counterparty_id, day::DATE AS day, sum(amount) AS exposure
    FROM (
        SELECT counterparty_id, amount, unnest(range(
            value_date, least(maturity_date, DATE '2026-07-01'), INTERVAL 1 DAY)) AS day
        FROM outstanding
    ) JOIN counterparty_limits USING (counterparty_id)
    WHERE credit_limit_eur >= 0
    GROUP BY counterparty_id, day, credit_limit_eur HAVING exposure > credit_limit_eur
)
SELECT counterparty_id, min(day) AS first_day, max(day) AS last_day, max(exposure) AS peak_exposure,
    last_day = DATE '2026-06-30' AS is_open
FROM (
    SELECT *, day - (row_number() OVER (PARTITION BY counterparty_id ORDER BY day))::INTEGER AS run
    FROM days_above
)
GROUP BY counterparty_id, run
