SELECT trade_id, amount AS notional_amount FROM (${trades}) WHERE amount > 100000000
