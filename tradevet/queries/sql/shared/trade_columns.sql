trade_id, trade_date, value_date, maturity_date, instrument_type, base_currency, quote_currency,
notional_amount, notional_currency, counterparty_id, buy_sell, status, trade_repository_ref,
clearing_eligible, booking_timestamp, source_system
