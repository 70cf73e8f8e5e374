SELECT TIMESTAMP '2026-07-01' AS generated_at, min(status) AS overall_status,
    count(*) AS total_rules_run, count(*) FILTER (failed = 0) AS rules_passed,
    count(*) FILTER (failed > 0) AS rules_failed, sum(failed)::BIGINT AS failing_records
FROM (${feed_validation})
