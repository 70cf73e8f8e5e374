WITH arrivals AS (
    SELECT source_system, booking_timestamp,
        epoch_us(received_at) - epoch_us(booking_timestamp) AS micros,
        micros // 1000000 - (micros % 1000000 < 0)::INTEGER AS delay,
        trade_id <> '' AND booking_timestamp < max(booking_timestamp) OVER (
            PARTITION BY trade_id ORDER BY received_at
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS overtaken
    FROM (${bookings})
), counted AS (
    SELECT *, count(delay) OVER (PARTITION BY source_system) AS timed,
        count(delay) OVER (PARTITION BY source_system ORDER BY delay) AS at_or_below
    FROM arrivals
)
SELECT source_system, count(*) AS bookings, count(*) - count(delay) AS untimed,
    count(*) FILTER (delay > 86400) AS late, count(*) FILTER (overtaken) AS out_of_order,
    min(delay) FILTER (at_or_below * 2 >= timed) AS median_delay,
    min(delay) FILTER (at_or_below * 100 >= timed * 99) AS p99_delay
FROM counted GROUP BY ALL
