WITH used AS (
    SELECT DISTINCT trade_id[5:]::BIGINT AS number
    FROM (${bookings}) WHERE regexp_full_match(trade_id, 'TRD-\d{1,18}')
)
SELECT lag(number) OVER (ORDER BY number) + 1 AS first_missing, number - 1 AS last_missing,
    number - first_missing AS missing_count
FROM used QUALIFY missing_count > 0
