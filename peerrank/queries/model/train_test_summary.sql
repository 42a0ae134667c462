SELECT side, count(ticker) AS n_rows, count(DISTINCT ticker) AS n_tickers,
       min(date) AS first_date, max(date) AS last_date, avg(outperforms) AS outperform_rate
FROM (VALUES ('train'), ('test')) AS sides (side)
LEFT JOIN labelled_factors ON side = IF(date <= DATE '2022-12-31', 'train', 'test')
GROUP BY side
