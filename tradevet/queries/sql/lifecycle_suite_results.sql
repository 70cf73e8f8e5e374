WITH checked AS (${checked_trades}), counts AS (
    SELECT *, if(rule_id = 'V13', 1, 2) AS ordinal
    FROM (${suite_counts}) WHERE rule_id IN ('V13', 'V10')
    UNION ALL
    SELECT 'X1', 'LIFECYCLE', count(*), count(*) FILTER (maturity_date < DATE '2026-06-30'), 3
    FROM checked WHERE status = 'ACTIVE'
    UNION ALL
    SELECT 'X2', 'LIFECYCLE', count(*), count(*) FILTER (isodow(trade_date) > 5), 4 FROM checked
    UNION ALL
    SELECT 'X3', 'FINANCIAL_LOGIC', count(*), count(*) FILTER (base_currency = quote_currency), 5
    FROM checked WHERE instrument_type = 'FX_FORWARD'
)
SELECT rule_id, ordinal, category, population - failed AS passed, failed,
    if(failed = 0, 'PASS', 'FAIL') AS status
FROM counts
