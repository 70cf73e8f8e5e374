SELECT transaction_key, trade_id, trade_date_key, value_date_key, counterparty_key, instrument_key,
    currency_key, notional_amount, amount AS notional_amount_eur, buy_sell, status,
    trade_repository_ref, flag AS clearing_eligible, TIMESTAMP '2026-07-01' AS load_timestamp
FROM (${star})
