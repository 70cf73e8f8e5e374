SELECT booking_timestamp::DATE AS booking_date, source_system,
    count(*) FILTER (NOT is_late) AS on_time, count(*) FILTER (fails AND NOT is_late) AS failing,
    count(*) FILTER (is_late) AS late
FROM (
    SELECT *, coalesce(received_at >= booking_timestamp::DATE + INTERVAL 96 HOUR, false) AS is_late
    FROM (${checked_bookings})
)
GROUP BY ALL
