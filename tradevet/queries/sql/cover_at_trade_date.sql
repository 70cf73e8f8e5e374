SELECT trade_id, trades.counterparty_id, trade_date, valid_from, credit_limit_eur, credit_rating,
    CASE
        WHEN trades.counterparty_id IS NULL OR trade_date IS NULL OR amount IS NULL
            THEN 'UNCHECKABLE'
        WHEN credit_limit_eur IS NULL THEN 'NO_LIMIT'
        WHEN amount > credit_limit_eur THEN 'ABOVE_LIMIT'
        ELSE 'COVERED'
    END AS outcome
FROM (${trades}) AS trades
LEFT JOIN (${limit_history}) AS history ON history.counterparty_id = trades.counterparty_id
    AND valid_from <= trade_date AND trade_date < coalesce(valid_to, 'infinity')
