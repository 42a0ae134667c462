SELECT CAST(name AS DATE) AS call_date, top_return, bottom_return, market_return,
       product(1 + top_return) OVER so_far AS top_curve,
       product(1 + bottom_return) OVER so_far AS bottom_curve,
       product(1 + market_return) OVER so_far AS market_curve
FROM grouped_call_metrics
WHERE kind = 'date'
WINDOW so_far AS (ORDER BY name)
