SELECT counterparty_id, trade_exposure, position_exposure,
    trade_exposure - position_exposure AS difference
FROM (${reconciled}) WHERE abs(difference) * 10000 > abs(position_exposure)
