WITH results AS (
    SELECT *, failed AS records_saved, rule_id = 'V13' AS has_regulatory_note
    FROM (${feed_validation})
), listed AS (
    SELECT 'by_category' AS section,
        row_number() OVER (PARTITION BY category ORDER BY ordinal) AS place, *
    FROM results
    UNION ALL
    SELECT 'failures_only', row_number() OVER (ORDER BY ordinal), * FROM results WHERE failed > 0
)
SELECT section, rule_id, category, place::INTEGER AS list_position, passed, failed, status,
    records_saved, has_regulatory_note
FROM listed
