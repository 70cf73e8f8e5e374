-- The row rules on the clean trades.
SELECT *,
    trade_id IS NULL OR trade_date IS NULL OR counterparty_id IS NULL
        OR notional_amount IS NULL AS v1,
    false AS v2,
    coalesce(counterparty_id NOT IN (SELECT counterparty_id FROM counterparty_limits), true) AS v3,
    coalesce(value_date < trade_date, false) AS v4,
    coalesce(instrument_type IN ${derivatives} AND maturity_date <= value_date, false) AS v5,
    is_non_positive AS v6,
    coalesce(status = 'ACTIVE' AND trade_repository_ref IS NULL, false) AS v13
FROM (${trades})
