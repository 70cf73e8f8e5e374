WITH raw_transactions AS (${as_csv}), checked AS (${checked_trades})
SELECT 'V4_V5' AS rule_id, trade_id, trade_date, value_date, maturity_date
FROM checked WHERE v4 OR v5
UNION ALL BY NAME
SELECT 'V13' AS rule_id, trade_id, trade_date, instrument_type FROM checked WHERE v13
