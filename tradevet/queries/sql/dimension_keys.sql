SELECT trade_id, trade_date_key, value_date_key, counterparty_key, instrument_key, currency_key
FROM (${star})
