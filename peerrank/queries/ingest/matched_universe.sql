SELECT ticker, cik, count(*) OVER (PARTITION BY cik) AS share_classes
FROM universe_tickers JOIN cik_lookup USING (ticker)
