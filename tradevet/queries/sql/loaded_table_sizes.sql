WITH raw_transactions AS (${as_csv})
SELECT 'DIM_COUNTERPARTY' AS table_name, count(*) AS row_count FROM counterparty_limits
UNION ALL SELECT 'DIM_INSTRUMENT', count(*) FROM (${instruments})
UNION ALL SELECT 'DIM_DATE', count(*) FROM (${date_dimension})
UNION ALL SELECT 'DIM_CURRENCY', count(*) FROM (${currency_dimension})
UNION ALL SELECT 'FACT_TRANSACTIONS', count(*) FROM (${trades})
