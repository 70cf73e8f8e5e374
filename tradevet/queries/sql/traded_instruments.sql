SELECT permitted.*, count(trades.instrument_type) AS trades
FROM (${instruments}) AS permitted
LEFT JOIN (${trades}) AS trades ON trades.instrument_type = permitted.instrument_type
GROUP BY ALL
