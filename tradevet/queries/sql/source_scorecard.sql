SELECT source_system, date_trunc('month', received_at)::DATE AS received_month,
    count(*) AS bookings,
    count(*) FILTER (v1) AS v1_failed, count(*) FILTER (v2) AS v2_failed,
    count(*) FILTER (v3) AS v3_failed, count(*) FILTER (v4) AS v4_failed,
    count(*) FILTER (v5) AS v5_failed, count(*) FILTER (v6) AS v6_failed,
    count(*) FILTER (v13) AS v13_failed, count(*) FILTER (fails) AS failing_bookings,
    avg(if(fails, 0, 1)) AS pass_rate
FROM (${checked_bookings}) GROUP BY ALL
