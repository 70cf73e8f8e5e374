SELECT * FROM (${rule_results}) WHERE status = 'FAIL'
