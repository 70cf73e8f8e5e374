WITH compared AS (
    SELECT *, concat_ws(',',
        if(raw.trade_id IS DISTINCT FROM trade_id, 'trade_id', NULL),
        if(raw.trade_date IS DISTINCT FROM trade_date::TEXT, 'trade_date', NULL),
        if(raw.value_date IS DISTINCT FROM value_date::TEXT, 'value_date', NULL),
        if(raw.maturity_date IS DISTINCT FROM maturity_date::TEXT, 'maturity_date', NULL),
        if(raw.instrument_type IS DISTINCT FROM instrument_type, 'instrument_type', NULL),
        if(raw.base_currency IS DISTINCT FROM base_currency, 'base_currency', NULL),
        if(raw.quote_currency IS DISTINCT FROM quote_currency, 'quote_currency', NULL),
        if(raw.notional_amount IS DISTINCT FROM notional_amount, 'notional_amount', NULL),
        if(raw.notional_currency IS DISTINCT FROM notional_currency, 'notional_currency', NULL),
        if(raw.counterparty_id IS DISTINCT FROM counterparty_id, 'counterparty_id', NULL),
        if(raw.buy_sell IS DISTINCT FROM buy_sell, 'buy_sell', NULL),
        if(raw.status IS DISTINCT FROM status, 'status', NULL),
        if(raw.trade_repository_ref IS DISTINCT FROM trade_repository_ref,
            'trade_repository_ref', NULL),
        if(raw.clearing_eligible IS DISTINCT FROM clearing_eligible, 'clearing_eligible', NULL),
        if(raw.booking_timestamp IS DISTINCT FROM
            if(booking_timestamp IS NULL, NULL, bare.booking_timestamp), 'booking_timestamp', NULL),
        if(raw.source_system IS DISTINCT FROM source_system, 'source_system', NULL)
    ) AS changed_columns
    FROM (${bookings})
)
SELECT trade_id, booking_timestamp, received_at,
    CASE
        WHEN row_number() OVER (
            PARTITION BY trade_id ORDER BY ${preference}, received_at, changed_columns
        ) > 1 THEN 'SUPERSEDED'
        WHEN instrument_type IN ${permitted} THEN 'KEPT'
        ELSE 'INVALID_INSTRUMENT'
    END AS disposition,
    changed_columns
FROM compared
