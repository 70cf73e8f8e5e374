WITH arrivals AS (
    SELECT trade_id, received_at, count(*) AS copies,
        received_at > lag(received_at) OVER (PARTITION BY trade_id ORDER BY received_at)
            + INTERVAL 24 HOUR AS after_gap
    FROM (${bookings}) WHERE trade_id <> '' GROUP BY trade_id, received_at
)
SELECT trade_id, min(received_at) AS first_received, max(received_at) AS last_received,
    sum(copies)::BIGINT AS bookings
FROM (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY trade_id ORDER BY received_at) AS burst
    FROM arrivals
)
GROUP BY trade_id, burst HAVING bookings > 1
