-- The rows of "counts" as results, in the order of the rules' numbers.
SELECT rule_id,
    (row_number() OVER (ORDER BY regexp_extract(rule_id, '\d+')::INTEGER))::INTEGER AS ordinal,
    category, population - failed AS passed, failed, if(failed = 0, 'PASS', 'FAIL') AS status
FROM counts
