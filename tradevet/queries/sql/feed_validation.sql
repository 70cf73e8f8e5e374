WITH raw_transactions AS (${as_csv})
SELECT * FROM (${rule_results})
