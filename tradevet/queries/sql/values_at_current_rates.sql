SELECT trade_id, notional_currency, amount, rate AS eur_rate, amount_eur FROM (${valued})
