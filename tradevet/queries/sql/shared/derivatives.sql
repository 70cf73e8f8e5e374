('FX_FORWARD', 'INTEREST_RATE_SWAP', 'COMMODITY_FORWARD')
