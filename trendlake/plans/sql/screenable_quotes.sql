-- Whether a row's quote is neither a leveraged token nor a stablecoin.
right(quote, 4) NOT IN ('BULL', 'BEAR')
AND quote NOT IN ('BUSD', 'DAI', 'GUSD', 'PAX', 'TUSD', 'USDC', 'USDD', 'USDH', 'USDJ', 'USDP', 'USDT')
