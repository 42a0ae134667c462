SELECT ticker, last_day(date) AS month_end, max(date) AS last_trade_date,
       last(close ORDER BY date) AS close,
       last(volume ORDER BY date) FILTER (volume IS NOT NULL) AS volume,
       count(*) AS n_days
FROM latest_quotes
GROUP BY ticker, month_end
