-- The unreported active trades of the rows in "raw_transactions", as they read from CSV exports.
SELECT transaction_key, nullif(trade_id, '') AS trade_id, trade_date, instrument_type,
    nullif(counterparty_name, '') AS counterparty_name, nullif(currency_code, '') AS currency_code,
    amount AS notional_amount_eur
FROM (${star}) WHERE status = 'ACTIVE' AND coalesce(trade_repository_ref, '') = ''
