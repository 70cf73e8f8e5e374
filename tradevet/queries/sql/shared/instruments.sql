SELECT key::BIGINT AS instrument_key, instrument_type, instrument_class, is_derivative,
    is_derivative AS clearing_eligible
FROM (VALUES
    (1, 'FX_FORWARD', 'FX', true),
    (2, 'INTEREST_RATE_SWAP', 'RATES', true),
    (3, 'CASH_DEPOSIT', 'MONEY_MARKET', false),
    (4, 'COMMODITY_FORWARD', 'COMMODITY', true)
) AS permitted (key, instrument_type, instrument_class, is_derivative)
