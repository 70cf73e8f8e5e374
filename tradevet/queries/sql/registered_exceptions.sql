SELECT trade_id, rule_id, min(run_date) AS first_seen, max(run_date) AS last_seen,
    count(*) AS runs_failed, if(last_seen = DATE '2026-07-01', 'OPEN', 'RESOLVED') AS state
FROM (
    (WITH run AS (SELECT DATE '2026-04-01') FROM (${run_failures}))
    UNION ALL (WITH run AS (SELECT DATE '2026-05-01') FROM (${run_failures}))
    UNION ALL (WITH run AS (SELECT DATE '2026-06-01') FROM (${run_failures}))
    UNION ALL (WITH run AS (SELECT DATE '2026-07-01') FROM (${run_failures}))
)
GROUP BY trade_id, rule_id
