WITH verdicts AS (
    SELECT unnest([
        {column_name: 'trade_id', check_name: 'FORMAT', value: raw.trade_id,
            valid: regexp_full_match(raw.trade_id, 'TRD-\d+')},
        ('trade_id', 'UNIQUE', raw.trade_id, copies = 1),
        ('trade_date', 'FORMAT', raw.trade_date, trade_date IS NOT NULL),
        ('value_date', 'FORMAT', raw.value_date, value_date IS NOT NULL),
        ('maturity_date', 'FORMAT', raw.maturity_date, maturity_date IS NOT NULL),
        ('booking_timestamp', 'FORMAT', raw.booking_timestamp, booking_timestamp IS NOT NULL),
        ('base_currency', 'FORMAT', raw.base_currency, base_currency SIMILAR TO '[A-Z]{3}'),
        ('quote_currency', 'FORMAT', raw.quote_currency, quote_currency SIMILAR TO '[A-Z]{3}'),
        ('notional_currency', 'FORMAT', raw.notional_currency,
            notional_currency SIMILAR TO '[A-Z]{3}'),
        ('instrument_type', 'DOMAIN', raw.instrument_type, instrument_type IN ${permitted}),
        ('buy_sell', 'DOMAIN', raw.buy_sell, buy_sell IN ('BUY', 'SELL')),
        ('status', 'DOMAIN', raw.status, status IN ('ACTIVE', 'SETTLED', 'PENDING', 'CANCELLED')),
        ('clearing_eligible', 'DOMAIN', raw.clearing_eligible,
            clearing_eligible IN ('TRUE', 'FALSE')),
        ('notional_amount', 'RANGE', raw.notional_amount, amount > 0),
        ('counterparty_id', 'REFERENCE', raw.counterparty_id,
            counterparty_id IN (SELECT counterparty_id FROM counterparty_limits))
    ], recursive := true)
    FROM (SELECT *, count(*) OVER (PARTITION BY raw.trade_id) AS copies FROM (${bookings}))
    RIGHT JOIN (SELECT 'at least one row') ON true
)
SELECT column_name, check_name, count(value) AS checked,
    count(value) FILTER (
        valid IS NOT true OR (check_name <> 'UNIQUE' AND value <> trim(value, ${white_space}))
    ) AS violations
FROM verdicts GROUP BY ALL
