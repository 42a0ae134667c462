SELECT months.ticker, date, close, report_date, revenue, shares_outstanding,
       close * shares_outstanding AS market_cap,
       CASE WHEN market_cap IS NOT NULL THEN ln(greatest(market_cap, 1)) END AS log_market_cap,
       coalesce(market_cap > 300000000, false) AS above_floor
FROM month_end_returns AS months ASOF LEFT JOIN build_financials AS reports
  ON months.ticker = reports.ticker AND months.date >= reports.report_date
