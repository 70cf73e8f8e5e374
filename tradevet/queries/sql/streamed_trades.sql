${clean_trades}
