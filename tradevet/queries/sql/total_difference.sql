SELECT coalesce(sum(trade_exposure), 0) AS trade_total,
    coalesce(sum(position_exposure), 0) AS position_total,
    trade_total - position_total AS difference,
    if(abs(difference) * 10000 > abs(position_total), 'FAIL', 'PASS') AS status
FROM (${reconciled})
