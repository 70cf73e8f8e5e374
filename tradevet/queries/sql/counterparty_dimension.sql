SELECT row_number() OVER (ORDER BY counterparty_id) AS counterparty_key, * FROM counterparty_limits
