SELECT trade_id, unnest(list_where(
    ['trade_id', 'trade_date', 'counterparty_id', 'notional_amount', 'instrument_type'],
    [trade_id IS NULL, trade_date IS NULL, counterparty_id IS NULL, notional_amount IS NULL,
        instrument_type IS NULL])) AS null_field
FROM raw_transactions
