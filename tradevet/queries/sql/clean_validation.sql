WITH raw_transactions AS (${as_csv}), checked AS (${checked_trades}),
counts AS (SELECT * FROM (${suite_counts}) WHERE rule_id <> 'V2')
${suite_results}
