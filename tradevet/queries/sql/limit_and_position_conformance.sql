WITH limit_checks AS (
    SELECT unnest([
        {column_name: 'counterparty_id', check_name: 'NOT_NULL',
            violations: count(*) - count(counterparty_id)},
        ('counterparty_name', 'NOT_NULL', count(*) - count(counterparty_name)),
        ('country', 'NOT_NULL', count(*) - count(country)),
        ('credit_limit_eur', 'NOT_NULL', count(*) - count(credit_limit_eur)),
        ('credit_rating', 'NOT_NULL', count(*) - count(credit_rating)),
        ('approved_date', 'NOT_NULL', count(*) - count(approved_date)),
        ('counterparty_id', 'FORMAT', count(*) FILTER (counterparty_id NOT SIMILAR TO 'CP\d+')),
        ('credit_limit_eur', 'RANGE', count(*) FILTER (credit_limit_eur <= 0))
    ], recursive := true)
    FROM counterparty_limits
), position_checks AS (
    SELECT unnest([
        {column_name: 'counterparty_id', check_name: 'NOT_NULL',
            violations: count(*) - count(counterparty_id)},
        ('currency', 'NOT_NULL', count(*) - count(currency)),
        ('net_notional_eur', 'NOT_NULL', count(*) - count(net_notional_eur)),
        ('active_trade_count', 'NOT_NULL', count(*) - count(active_trade_count)),
        ('report_date', 'NOT_NULL', count(*) - count(report_date)),
        ('counterparty_id', 'REFERENCE', count(counterparty_id) FILTER (NOT listed)),
        ('currency', 'FORMAT', count(*) FILTER (currency NOT SIMILAR TO '[A-Z]{3}')),
        ('active_trade_count', 'RANGE', count(*) FILTER (active_trade_count < 0)),
        ('counterparty_id', 'UNIQUE', count(*) FILTER (copies > 1))
    ], recursive := true)
    FROM (
        SELECT *, counterparty_id IN (SELECT counterparty_id FROM counterparty_limits) AS listed,
            count(*) OVER (PARTITION BY counterparty_id, currency, report_date) AS copies
        FROM position_summary
    )
)
SELECT 'counterparty_limits' AS table_name, * FROM limit_checks
UNION ALL SELECT 'position_summary', * FROM position_checks
