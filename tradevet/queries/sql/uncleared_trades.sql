SELECT trade_id, amount AS notional_amount, flag AS clearing_eligible
FROM (${trades}) WHERE amount > 50000000 AND flag IS NOT true
