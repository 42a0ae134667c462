SELECT price_momentum.*, volatility
FROM price_momentum JOIN rolling_volatility USING (ticker, date)
QUALIFY date = max(date) OVER (PARTITION BY ticker)
