WITH days AS (
    SELECT received_at::DATE AS received_date, count(*) AS bookings,
    count(*) FILTER (fails) AS failing
    FROM (${checked_bookings}) GROUP BY ALL
)
SELECT today.*, coalesce(sum(earlier.bookings), 0)::BIGINT AS baseline_bookings,
    coalesce(sum(earlier.failing), 0)::BIGINT AS baseline_failing,
    today.failing >= 5 AND baseline_bookings > 0
        AND today.failing * baseline_bookings > 2 * baseline_failing * today.bookings AS is_alert
FROM days AS today
LEFT JOIN days AS earlier ON today.received_date - earlier.received_date BETWEEN 1 AND 28
GROUP BY today.received_date, today.bookings, today.failing
