SELECT trade_id, trade_date, value_date, maturity_date, unnest(list_where(
    ['VALUE_DATE_BEFORE_TRADE_DATE', 'MATURITY_DATE_BEFORE_VALUE_DATE'],
    [(value_date < trade_date) IS true,
        (instrument_type IN ${derivatives} AND maturity_date <= value_date) IS true]
)) AS failure_type
FROM raw_transactions
