SELECT counterparty_id,
    (row_number() OVER (PARTITION BY counterparty_id ORDER BY amount DESC, trade_id NULLS LAST))
        ::INTEGER AS trade_rank,
    trade_id, amount, breach_amount_eur, amount >= breach_amount_eur AS clears_breach
FROM (${active}) JOIN (${counterparty_exposure}) USING (counterparty_id)
WHERE breach_amount_eur > 0 AND amount IS NOT NULL QUALIFY trade_rank <= 5
