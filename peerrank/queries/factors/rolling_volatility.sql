SELECT ticker, date, count("return") OVER recent AS n_returns,
       CASE WHEN n_returns >= 20 THEN stddev_samp("return") OVER recent END AS volatility
FROM price_momentum
WINDOW recent AS (PARTITION BY ticker ORDER BY date ROWS 125 PRECEDING)
