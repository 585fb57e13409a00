FROM ${trade_lifecycle}
