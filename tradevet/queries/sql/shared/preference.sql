booking_timestamp DESC NULLS LAST, trade_date NULLS LAST, value_date NULLS LAST,
maturity_date NULLS LAST, instrument_type NULLS LAST, base_currency NULLS LAST,
quote_currency NULLS LAST, notional_amount NULLS LAST, notional_currency NULLS LAST,
counterparty_id NULLS LAST, buy_sell NULLS LAST, status NULLS LAST,
trade_repository_ref NULLS LAST, clearing_eligible NULLS LAST, source_system NULLS LAST
