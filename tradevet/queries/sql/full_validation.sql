WITH raw_transactions AS (${as_csv}), checked AS (${checked_trades}), counts AS (
    (${suite_counts})
    UNION ALL SELECT 'V7', 'RECONCILIATION', count(*),
        (SELECT count(*) FROM (${exposure_differences})) FROM (${reconciled})
    UNION ALL SELECT 'V8', 'RECONCILIATION', count(*),
        count(*) FILTER (trade_count <> position_count) FROM (${reconciled})
    UNION ALL SELECT 'V9', 'RECONCILIATION', 1, count(*) FILTER (status = 'FAIL')
    FROM (${total_difference})
    UNION ALL SELECT 'V11', 'LIMIT_MONITORING', count(*), count(*) FILTER (amount > 100000000)
    FROM checked
    UNION ALL SELECT 'V12', 'LIMIT_MONITORING', count(*),
        count(*) FILTER (DATE '2026-06-30' - trade_date > 30) FROM checked WHERE status = 'PENDING'
    UNION ALL SELECT 'V14', 'REGULATORY', count(*), count(*) FILTER (flag IS NOT true)
    FROM checked WHERE amount > 50000000
)
${suite_results}
