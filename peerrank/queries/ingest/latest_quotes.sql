SELECT ticker, trade_date AS date,
       last(close_price ORDER BY fetched_at) AS close,
       last(volume ORDER BY fetched_at) AS volume,
       count(DISTINCT fetched_at) AS n_fetches,
       count(DISTINCT close_price) > 1 AS revised
FROM daily_quotes
WHERE isfinite(close_price)
GROUP BY ticker, trade_date
