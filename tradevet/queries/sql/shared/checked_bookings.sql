-- The row rules on the bookings as they stand.
SELECT raw.trade_id, raw.counterparty_id, raw.status, raw, amount, received_at, source_system,
    booking_timestamp, trade_date, value_date, maturity_date, bare,
    raw.trade_id IS NULL OR raw.trade_date IS NULL OR raw.counterparty_id IS NULL
        OR raw.notional_amount IS NULL OR raw.instrument_type IS NULL AS v1,
    coalesce(bare.instrument_type NOT IN ${permitted}, true) AS v2,
    listed_id IS NULL AS v3,
    coalesce(value_date < trade_date, false) AS v4,
    coalesce(raw.instrument_type IN ${derivatives} AND maturity_date <= value_date, false) AS v5,
    is_non_positive AS v6,
    coalesce(raw.status = 'ACTIVE' AND raw.trade_repository_ref IS NULL, false) AS v13,
    v1 OR v2 OR v3 OR v4 OR v5 OR v6 OR v13 AS fails
FROM (${bookings})
LEFT JOIN (SELECT counterparty_id AS listed_id FROM counterparty_limits)
    ON listed_id = raw.counterparty_id
