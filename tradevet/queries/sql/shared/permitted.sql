('FX_FORWARD', 'INTEREST_RATE_SWAP', 'CASH_DEPOSIT', 'COMMODITY_FORWARD')
