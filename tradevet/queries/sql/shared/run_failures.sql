-- The row rules that the clean trades fail, given the bookings received before the date in "run".
WITH raw_transactions AS (FROM raw_transactions WHERE received_at < (FROM run))
SELECT trade_id, unnest(${failed_rules}) AS rule_id, (FROM run) AS run_date
FROM (${checked_trades})
