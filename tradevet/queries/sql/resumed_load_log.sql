WITH raw_transactions AS (${as_csv}), sizes AS (
    SELECT (SELECT count(*) FROM raw_transactions) AS records_input, count(*) AS records_clean
    FROM (${trades})
)
SELECT TIMESTAMP '2026-07-01' AS run_timestamp, 'SUCCESS' AS status, records_input, records_clean,
    records_input - records_clean AS records_rejected,
    'DIM_COUNTERPARTY,DIM_INSTRUMENT,DIM_DATE,DIM_CURRENCY,FACT_TRANSACTIONS' AS tables_loaded
FROM sizes
