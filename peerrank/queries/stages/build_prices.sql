SELECT ticker, date, close, volume
FROM latest_quotes
WHERE ticker IN (SELECT ticker FROM build_financials)
  AND date >= DATE '2010-01-01' AND date < (SELECT run_date FROM run_settings)
