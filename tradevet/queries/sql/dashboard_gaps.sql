SELECT 1 AS load_no, *, TIMESTAMP '2026-06-01' AS load_timestamp FROM (
    WITH raw_transactions AS (SELECT * FROM (${as_csv}) WHERE received_at < '2026-06-01')
    SELECT * FROM (${exported_gaps})
)
UNION ALL
SELECT 2, *, TIMESTAMP '2026-07-01' FROM (
    WITH raw_transactions AS (${as_csv})
    SELECT * FROM (${exported_gaps})
)
