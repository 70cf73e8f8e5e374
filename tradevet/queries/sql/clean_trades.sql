SELECT ${trade_columns} FROM (${trades})
