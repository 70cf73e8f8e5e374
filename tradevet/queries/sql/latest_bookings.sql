SELECT ${trade_columns} FROM (${latest})
