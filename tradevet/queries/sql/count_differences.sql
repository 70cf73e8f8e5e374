SELECT counterparty_id, trade_count, position_count, trade_count - position_count AS difference
FROM (${reconciled}) WHERE difference <> 0
