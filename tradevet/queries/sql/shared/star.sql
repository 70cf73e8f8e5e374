-- Every clean trade with its keys and the attributes that they lead to.
SELECT trades.*,
    coalesce(dealt.date_key, 0) AS trade_date_key, coalesce(settles.date_key, 0) AS value_date_key,
    coalesce(party.counterparty_key, 0) AS counterparty_key, instrument_key,
    coalesce(currency.currency_key, 0) AS currency_key,
    counterparty_name, instrument_class, is_derivative, currency_code, region
FROM (${keyed_trades}) AS trades
LEFT JOIN (${date_dimension}) AS dealt ON dealt.full_date = trade_date
LEFT JOIN (${date_dimension}) AS settles ON settles.full_date = value_date
LEFT JOIN (${counterparty_dimension}) AS party USING (counterparty_id)
LEFT JOIN (${instruments}) USING (instrument_type)
LEFT JOIN (${currency_dimension}) AS currency ON currency_code = notional_currency
