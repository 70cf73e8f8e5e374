${counterparty_exposure}
