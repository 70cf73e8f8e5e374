SELECT trade_id, lag(trade_id) OVER same_terms AS previous_trade_id, counterparty_id, amount,
    (epoch_us(booking_timestamp) - epoch_us(lag(booking_timestamp) OVER same_terms)) // 1000000
        AS gap_seconds
FROM (${trades})
WHERE status IS DISTINCT FROM 'CANCELLED' AND COLUMNS([
    'trade_id', 'booking_timestamp', 'counterparty_id', 'buy_sell', 'notional_currency', 'amount',
    'value_date', 'maturity_date']) IS NOT NULL
WINDOW same_terms AS (
    PARTITION BY counterparty_id, instrument_type, buy_sell, notional_currency, amount, value_date,
        maturity_date
    ORDER BY booking_timestamp, trade_id)
QUALIFY booking_timestamp <= lag(booking_timestamp) OVER same_terms + INTERVAL 2 HOUR
