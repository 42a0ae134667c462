SELECT months.date, count(*) AS n_rows, count(quarters.date) AS n_covered,
       n_covered / n_rows AS coverage
FROM month_end_returns AS months ASOF LEFT JOIN quarterly_sentiment AS quarters
  ON months.ticker = quarters.ticker AND months.date >= quarters.date
GROUP BY months.date
