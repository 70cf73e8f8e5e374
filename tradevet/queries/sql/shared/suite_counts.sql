-- The population and failures of the eight feed rules on the rows of "checked".
SELECT 'V1' AS rule_id, 'COMPLETENESS' AS category, count(*) AS population,
    count(*) FILTER (v1) AS failed
FROM checked
UNION ALL SELECT 'V2', 'COMPLETENESS', count(*), count(*) FILTER (v2) FROM checked
UNION ALL SELECT 'V3', 'COMPLETENESS', count(*), count(*) FILTER (v3) FROM checked
UNION ALL SELECT 'V4_V5', 'FINANCIAL_LOGIC', count(*), count(DISTINCT [trade_id]) FILTER (v4 OR v5)
FROM checked
UNION ALL SELECT 'V6', 'FINANCIAL_LOGIC', count(*), count(*) FILTER (v6) FROM checked
UNION ALL SELECT 'V10', 'LIMIT_MONITORING', count(*), count(*) FILTER (exposure > credit_limit_eur)
FROM (
    SELECT counterparty_id, coalesce(sum(amount), 0) AS exposure
    FROM checked WHERE status = 'ACTIVE' AND counterparty_id IS NOT NULL GROUP BY ALL
) LEFT JOIN counterparty_limits USING (counterparty_id)
UNION ALL SELECT 'V13', 'REGULATORY', count(*), count(*) FILTER (v13)
FROM checked WHERE status = 'ACTIVE'
UNION ALL SELECT 'V15', 'REGULATORY', count(*), count(*) FILTER (copies > 1)
FROM (SELECT count(*) OVER (PARTITION BY trade_id) AS copies FROM checked)
