-- The counts that the archive profile estimates.
SELECT year(trade_date) AS trade_year, count(*) AS n_rows,
       min(trade_date) AS first_date, max(trade_date) AS last_date,
       count(DISTINCT ticker) AS n_tickers, count(DISTINCT (ticker, trade_date)) AS n_ticker_days
FROM daily_quotes
GROUP BY trade_year
ORDER BY trade_year
