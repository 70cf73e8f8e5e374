WITH raw_transactions AS (${as_csv})
SELECT transaction_key, nullif(trade_id, '') AS trade_id, trade_date, value_date,
    nullif(counterparty_name, '') AS counterparty_name, nullif(currency_code, '') AS currency_code,
    instrument_type, instrument_class, is_derivative, is_derivative AS instrument_clearing_eligible,
    amount AS notional_amount_eur, nullif(trade_repository_ref, '') AS trade_repository_ref
FROM (${star})
