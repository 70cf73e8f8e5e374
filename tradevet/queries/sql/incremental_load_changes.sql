WITH first_load AS (
    WITH raw_transactions AS (FROM raw_transactions WHERE received_at < DATE '2026-06-01')
    SELECT transaction_key, trade_id, struct_pack(${trade_columns}, amount) AS trade
    FROM (${keyed_trades})
), second_load AS (
    SELECT trade_id, struct_pack(${trade_columns}, amount) AS trade FROM (${trades})
), changes AS (
    SELECT transaction_key AS old_key, coalesce(second_load.trade, first_load.trade) AS trade,
        CASE
            WHEN transaction_key IS NULL THEN 'INSERTED'
            WHEN second_load.trade IS NULL THEN 'DELETED'
            WHEN first_load.trade IS DISTINCT FROM second_load.trade THEN 'UPDATED'
            ELSE 'UNCHANGED'
        END AS change_type
    FROM first_load FULL JOIN second_load
        ON first_load.trade_id IS NOT DISTINCT FROM second_load.trade_id
)
SELECT
    coalesce(old_key, count(old_key) OVER () + row_number() OVER (
        PARTITION BY change_type
        ORDER BY trade.booking_timestamp DESC NULLS LAST, trade.trade_id DESC NULLS LAST
    )) AS transaction_key,
    trade.trade_id, change_type, trade.trade_date, listed.counterparty_id,
    trade.notional_currency AS currency_code, trade.status, trade.amount
FROM changes LEFT JOIN counterparty_limits AS listed
    ON listed.counterparty_id = trade.counterparty_id
