-- The feed as it reads from CSV, where empty fields and null tokens are null.
SELECT
    CASE WHEN COLUMNS(* EXCLUDE (received_at))
            NOT IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'NaN', 'nan', 'None')
        THEN COLUMNS(* EXCLUDE (received_at)) END,
    received_at
FROM raw_transactions
