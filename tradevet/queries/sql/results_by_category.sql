SELECT category, coalesce(string_agg(rule_id, ',' ORDER BY ordinal), '') AS rule_ids,
    count(rule_id)::INTEGER AS rules_run,
    (count(*) FILTER (status = 'FAIL'))::INTEGER AS rules_failed
FROM (
    SELECT unnest(['COMPLETENESS', 'FINANCIAL_LOGIC', 'RECONCILIATION', 'LIMIT_MONITORING',
        'REGULATORY']) AS category
) LEFT JOIN (${rule_results}) USING (category)
GROUP BY category
